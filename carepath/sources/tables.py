"""Source tables of the worklist.

Each source is one Parquet file or folder named after its table
(``<folder>/referral.parquet``).  Tables are read with their declared
schema, so Spark neither infers types nor touches files for it, and the
Parquet reader receives the pushed filters and the pruned column list of
each query.

Optional descriptive tables may be absent; they then read as empty tables
of their declared schema, and the columns they would add come out NULL.
Catalyst removes joins against such empty inputs from the plan.  A folder may
also hold several of them merged in one file, whose column ``source`` names
the table of each row; a table's own file is preferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.schemas import ALL_TABLES, CORE_TABLES, MERGED_CODE_SETS, MERGED_TABLES, OPTIONAL_TABLES, schema_of


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads one source table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(folder, table))


def existing_tables(spark: SparkSession, folder: str, tables) -> set[str]:
    """The ``tables`` present in ``folder``, found with one listing by the file
    system that Spark itself reads the folder from.  A folder that cannot be
    listed is an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = {status.getPath().getName() for status in files.listStatus(path)}
    return {t for t in tables if f"{t}.parquet" in names}


class Sources:
    """The tables of one worklist run, read once and shared by every plan.

    Returning the same DataFrame object for every use of a table keeps the
    plans of the staged datasets identical where they overlap, so Spark can
    reuse their exchanges instead of recomputing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        catalog: str | None = None,
        jdbc: dict | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.catalog = catalog
        self.jdbc = jdbc
        self._given = dict(tables or {})
        self._cache: dict[str, DataFrame] = {}
        self._absent: set[str] = set()
        self._present: set[str] | None = None

    @classmethod
    def at(cls, spark: SparkSession, place: str) -> "Sources":
        """The tables at ``place``: a folder, ``catalog:DATABASE`` for tables of the
        session's catalog, or a ``jdbc:`` URL."""
        if place.startswith("jdbc:"):
            return cls.from_jdbc(spark, place)
        if place.startswith("catalog:"):
            return cls.from_catalog(spark, place.removeprefix("catalog:"))
        return cls.from_folder(spark, place)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(spark, folder=folder)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Sources":
        return cls(spark, tables=tables)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str = "") -> "Sources":
        """Tables or views registered in the session's catalog, by their
        source names (qualified by ``database`` when given).  Each is
        projected and cast to its declared schema."""
        return cls(spark, catalog=database)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        partition_columns: Mapping[str, str] | None = None,
        num_partitions: int = 64,
        schema: str = "",
    ) -> "Sources":
        """Tables of a database read over JDBC.

        A table named in ``partition_columns`` is read by ``num_partitions``
        parallel range queries on that numeric column; its bounds come from
        one MIN/MAX query pushed to the database.  Other tables are read by
        a single query, which suits code and master tables.
        """
        return cls(
            spark,
            jdbc={
                "url": url,
                "properties": dict(properties or {}),
                "partition_columns": dict(partition_columns or {}),
                "num_partitions": num_partitions,
                "schema": schema,
            },
        )

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Sources":
        """The same sources with some tables replaced."""
        return Sources(self.spark, self.folder, {**self._given, **tables}, self.catalog, self.jdbc)

    def _from_jdbc(self, name: str) -> DataFrame | None:
        opts = self.jdbc
        qualified = f"{opts['schema']}.{name}" if opts["schema"] else name
        props = {"preferTimestampNTZ": "true", **opts["properties"]}
        reader = self.spark.read
        try:
            column = opts["partition_columns"].get(name)
            if column:
                # MIN and MAX are pushed to the database, quoted its way.
                bounds = (
                    reader.option("pushDownAggregate", "true")
                    .jdbc(opts["url"], qualified, properties=props)
                    .agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
                    .first()
                )
                if bounds is None or bounds["lo"] is None:
                    raw = reader.jdbc(opts["url"], qualified, properties=props)
                else:
                    raw = reader.jdbc(
                        opts["url"], qualified, column=column,
                        lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                        numPartitions=opts["num_partitions"], properties=props,
                    )
            else:
                raw = reader.jdbc(opts["url"], qualified, properties=props)
        except Exception as err:
            if "does not exist" in str(err) or "TABLE_OR_VIEW_NOT_FOUND" in str(err):
                return None
            raise
        by_lower = {c.lower(): c for c in raw.columns}
        return raw.select(
            *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema_of(name).fields]
        )

    def _from_catalog(self, name: str) -> DataFrame | None:
        qualified = f"{self.catalog}.{name}" if self.catalog else name
        if not self.spark.catalog.tableExists(qualified):
            return None
        raw = self.spark.table(qualified)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])

    def _empty(self, table: str) -> DataFrame:
        # A relation Catalyst knows to be empty (a false filter becomes an
        # empty local relation), so joins against it fold away.
        schema = schema_of(table)
        return self.spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        ).where(F.lit(False))

    def table(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise KeyError(f"unknown source table {name!r}")
        if name in self._cache:
            return self._cache[name]
        if name in self._given:
            df = self._given[name]
        elif self.catalog is not None or self.jdbc is not None:
            found = self._from_catalog(name) if self.catalog is not None else self._from_jdbc(name)
            if found is None:
                if name in CORE_TABLES:
                    raise KeyError(f"source table {name!r} was not found")
                found = self._empty(name)
                self._absent.add(name)
            df = found
        elif self.folder is None:
            if name in CORE_TABLES:
                raise KeyError(f"source table {name!r} was not supplied")
            df = self._empty(name)
            self._absent.add(name)
        elif name in OPTIONAL_TABLES and not self._file_present(name):
            if self._file_present(MERGED_TABLES[name][0]):
                df = self._from_merged(name)
            else:
                df = self._empty(name)
                self._absent.add(name)
        else:
            try:
                df = read_table(self.spark, self.folder, name)
            except AnalysisException as err:
                if name in OPTIONAL_TABLES and "PATH_NOT_FOUND" in str(err):
                    df = self._empty(name)
                    self._absent.add(name)
                else:
                    raise
        self._cache[name] = df
        return df

    def _file_present(self, name: str) -> bool:
        if self._present is None:
            merged = {file for file, _ in MERGED_TABLES.values()}
            self._present = existing_tables(self.spark, self.folder, sorted({*OPTIONAL_TABLES, *merged}))
        return name in self._present

    def _from_merged(self, name: str) -> DataFrame:
        file, stored = MERGED_TABLES[name]
        fields = [(f.name, stored.get(f.name, f.name), f.dataType) for f in schema_of(name).fields]
        schema = T.StructType([T.StructField("source", T.StringType())] + [T.StructField(c, t) for _, c, t in fields])
        rows = self.spark.read.schema(schema).parquet(table_path(self.folder, file)).where(F.col("source") == name)
        return rows.select(*[F.col(c).alias(out) for out, c, _ in fields])

    def has(self, name: str) -> bool:
        """True when ``name`` was supplied rather than replaced by an empty table."""
        self.table(name)
        return name not in self._absent

    def codes(self, code_set: str) -> tuple[DataFrame, str]:
        """The lookup of one code table held in ``zc_codes``, for ``decode``.

        Every code table is looked up through the same relation, all of
        ``zc_codes`` keyed by ``struct(code_set, code)``.  Spark broadcasts
        it once per query and reuses that broadcast for every decoded
        column.  ``zc_codes`` holds each (code set, code) once, so decoding
        never multiplies rows.
        """
        codes = self.table("zc_codes")
        if code_set in MERGED_CODE_SETS and self.folder is not None and self._file_present("master_details"):
            merged = self.spark.read.schema("source string, id bigint, name string").parquet(
                table_path(self.folder, "master_details"))
            codes = codes.where(F.col("code_set") == code_set).unionByName(
                merged.where(F.col("source") == code_set).select(
                    F.col("source").alias("code_set"), F.col("id").cast("int").alias("code"), "name"))
        book = codes.select(
            F.struct("code_set", "code").alias("__code_key"), F.col("name").alias("__code_name")
        )
        return book, code_set
