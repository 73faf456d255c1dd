"""Table specifications and loaders for the migration's target and source tables.

Target tables are typed: every column is text except the net weight, a 64-bit float. Source
extracts are staged as text exactly as delivered, plus the extract wave ``batch_id`` and the
``extracted_at`` time. Loaders take a path or a DataFrame and never infer types, so a material
number such as ``0001`` keeps its zeros and ``''`` stays distinct from NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdrecon.functions.numbers import nan_to_null


_TYPES = {"string": T.StringType, "double": T.DoubleType, "long": T.LongType}


@dataclass(frozen=True)
class TableSpec:
    """A target table: column names with declared types and lengths, and its key."""

    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    declared_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def label(self) -> str:
        return self.name.upper()

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t](), True) for c, t in self.columns])

    def source_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.column_names]
        fields += [
            T.StructField("batch_id", T.LongType(), True),
            T.StructField("extracted_at", T.TimestampType(), True),
        ]
        return T.StructType(fields)


# Declared target layout of the four master-data tables (VARCHAR lengths are recorded for the
# length report but not enforced on load), and the plant list they refer to.
MARA = TableSpec(
    "mara",
    (
        ("matnr", "string"),
        ("mtart", "string"),
        ("mbrsh", "string"),
        ("matkl", "string"),
        ("meins", "string"),
        ("ntgew", "double"),
        ("ersda", "string"),
    ),
    ("matnr",),
    {"matnr": 18, "mtart": 4, "mbrsh": 1, "matkl": 9, "meins": 3, "ersda": 10},
)
MAKT = TableSpec(
    "makt",
    (("matnr", "string"), ("spras", "string"), ("maktx", "string")),
    ("matnr", "spras"),
    {"matnr": 18, "spras": 2, "maktx": 40},
)
MARC = TableSpec(
    "marc",
    (("matnr", "string"), ("werks", "string"), ("dismm", "string"), ("beskz", "string")),
    ("matnr", "werks"),
    {"matnr": 18, "werks": 4, "dismm": 2, "beskz": 1},
)
KNA1 = TableSpec(
    "kna1",
    (("kunnr", "string"), ("name1", "string"), ("land1", "string"), ("ort01", "string")),
    ("kunnr",),
    {"kunnr": 10, "name1": 50, "land1": 3, "ort01": 35},
)
T001W = TableSpec(
    "t001w",
    (("werks", "string"), ("name1", "string"), ("land1", "string"), ("ort01", "string")),
    ("werks",),
)
PLANT_STATUS = TableSpec(
    "plant_status",
    (("werks", "string"), ("bukrs", "string"), ("valid_from", "string"), ("valid_to", "string")),
    ("werks",),
)

TARGET_SPECS: dict[str, TableSpec] = {s.name: s for s in (MARA, MAKT, MARC, KNA1)}
SOURCE_NAMES: dict[str, str] = {name: f"src_{name}" for name in TARGET_SPECS}


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives under a data folder: one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_frame(spark: SparkSession, data) -> DataFrame:
    if isinstance(data, DataFrame):
        return data
    return spark.read.parquet(data)


def load_target(spark: SparkSession, data, spec: TableSpec) -> DataFrame:
    """Load a target table under its declared types.

    Text columns are taken as stored. The weight becomes a 64-bit float; NaN and text that
    is not a number become NULL, since a typed column cannot hold them.
    """
    df = _as_frame(spark, data)
    cols = []
    for name, type_name in spec.columns:
        c = F.col(name)
        if type_name == "double":
            c = nan_to_null(c.try_cast("double"))
        else:
            c = c.cast(type_name)
        cols.append(c.alias(name))
    return df.select(*cols)


def load_source(spark: SparkSession, data, spec: TableSpec) -> DataFrame:
    """Stage a source extract as text, keeping formatting, blanks and repeated rows.

    Business columns become strings (typed input is rendered as text); the wave number and
    the extract time are carried through unchanged.
    """
    df = _as_frame(spark, data)
    cols = [F.col(c).cast("string").alias(c) for c in spec.column_names]
    cols += [
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("extracted_at").cast("timestamp").alias("extracted_at"),
    ]
    return df.select(*cols)


class MigrationTables:
    """Lazily loaded target tables, source extracts and the plant list of one data folder.

    Each property is a lazy DataFrame; nothing is read until an action runs, and Catalyst
    prunes every scan to the columns a query uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _target(self, spec: TableSpec) -> DataFrame:
        return load_target(self.spark, table_path(self.data_dir, spec.name), spec)

    def _source(self, spec: TableSpec) -> DataFrame:
        return load_source(self.spark, table_path(self.data_dir, SOURCE_NAMES[spec.name]), spec)

    @cached_property
    def mara(self) -> DataFrame:
        return self._target(MARA)

    @cached_property
    def makt(self) -> DataFrame:
        return self._target(MAKT)

    @cached_property
    def marc(self) -> DataFrame:
        return self._target(MARC)

    @cached_property
    def kna1(self) -> DataFrame:
        return self._target(KNA1)

    @cached_property
    def src_mara(self) -> DataFrame:
        return self._source(MARA)

    @cached_property
    def src_makt(self) -> DataFrame:
        return self._source(MAKT)

    @cached_property
    def src_marc(self) -> DataFrame:
        return self._source(MARC)

    @cached_property
    def src_kna1(self) -> DataFrame:
        return self._source(KNA1)

    @cached_property
    def t001w(self) -> DataFrame:
        return load_target(self.spark, table_path(self.data_dir, T001W.name), T001W)

    @cached_property
    def plant_status(self) -> DataFrame:
        return load_target(self.spark, table_path(self.data_dir, PLANT_STATUS.name), PLANT_STATUS)

    def as_dict(self) -> Mapping[str, DataFrame]:
        """The eight migration tables by name, each loaded only when first looked up."""
        return _LazyTables(self)


class _LazyTables(Mapping):
    NAMES = ("mara", "makt", "marc", "kna1", "src_mara", "src_makt", "src_marc", "src_kna1")

    def __init__(self, tables: MigrationTables):
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        return getattr(self._tables, name)

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)
