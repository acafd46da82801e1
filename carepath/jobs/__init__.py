"""Named jobs: each takes ``(spark, folder)`` and returns a lazy DataFrame.

``folder`` holds one Parquet file per source table.  Parameters come from
``WorklistConfig.from_session``: the defaults, with the run date taken from
``carepath.asOf`` in the session configuration when set.  Where a job's
result can be stated in plain SQL, the SQL stands beside it as an
``*_SQL`` constant over views named after the source tables.
"""


def named_jobs() -> dict:
    """Every job of the form ``job(spark, folder)``, by name; further parameters have defaults."""
    import importlib
    import inspect

    jobs = {}
    for module_name in ("filters", "lookups", "datasets", "worklist", "reports", "reviews", "stored", "stream"):
        module = importlib.import_module(f"carepath.jobs.{module_name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            first, rest = (params := list(inspect.signature(fn).parameters.values()))[:2], params[2:]
            if [p.name for p in first] == ["spark", "folder"] and all(p.default is not p.empty for p in rest):
                jobs[name] = fn
    return jobs
