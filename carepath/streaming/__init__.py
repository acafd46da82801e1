"""Keeping the worklist current while appointments arrive as a stream."""

from carepath.streaming.pairs import PairStream, start_pair_stream

__all__ = ["PairStream", "start_pair_stream"]
