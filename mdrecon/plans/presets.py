"""The preset migration suite: fifteen checks over the material and customer master.

The labels (dimension, check name, table label) are output data that dashboards and ad-hoc SQL
select on, so they are kept exactly as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mdrecon.operators.checks import (
    InDomain,
    MatchesSource,
    NotBlank,
    Positive,
    PresentInTarget,
    References,
    TrimmedLength,
    UniqueKey,
    run_checks,
)
from mdrecon.sources.tables import MigrationTables

# Allowed material types (MARA.MTART) and procurement types (MARC.BESKZ).
MATERIAL_TYPES = ("FERT", "HALB", "ROH", "HAWA", "DIEN", "VERP")
PROCUREMENT_TYPES = ("E", "F", "X")

# Dimension names of the suite.
COMPLETENESS = "Completeness"
VALIDITY = "Validity"
UNIQUENESS = "Uniqueness"
REFERENTIAL = "Referential Integrity"
CONSISTENCY = "Consistency"

# Published check names.
MTART_NOT_NULL = "MARA.MTART not null"
MEINS_NOT_NULL = "MARA.MEINS not null"
MAKTX_NOT_NULL = "MAKT.MAKTX not null"
NAME1_NOT_NULL = "KNA1.NAME1 not null"
MTART_ALLOWED = "MARA.MTART in allowed material types"
NTGEW_POSITIVE = "MARA.NTGEW positive number"
BESKZ_ALLOWED = "MARC.BESKZ in (E,F,X)"
LAND1_TWO_CHARS = "KNA1.LAND1 is 2-char ISO code"
MATNR_UNIQUE = "MARA.MATNR unique"
MAKT_KEY_UNIQUE = "MAKT (MATNR,SPRAS) unique"
KUNNR_UNIQUE = "KNA1.KUNNR unique"
MAKT_IN_MARA = "MAKT.MATNR exists in MARA"
MARC_IN_MARA = "MARC.MATNR exists in MARA"
SOURCE_MARA_PRESENT = "Source MARA rows present in target"
NTGEW_MATCHES = "MARA.NTGEW matches source"

Q_MTART_NOT_NULL = NotBlank(COMPLETENESS, MTART_NOT_NULL, "MARA", "mara", column="mtart")
Q_MEINS_NOT_NULL = NotBlank(COMPLETENESS, MEINS_NOT_NULL, "MARA", "mara", column="meins")
Q_MAKTX_NOT_NULL = NotBlank(COMPLETENESS, MAKTX_NOT_NULL, "MAKT", "makt", column="maktx")
Q_NAME1_NOT_NULL = NotBlank(COMPLETENESS, NAME1_NOT_NULL, "KNA1", "kna1", column="name1")
Q_MTART_ALLOWED = InDomain(VALIDITY, MTART_ALLOWED, "MARA", "mara", column="mtart",
                           values=MATERIAL_TYPES)
Q_NTGEW_POSITIVE = Positive(VALIDITY, NTGEW_POSITIVE, "MARA", "mara", column="ntgew")
Q_BESKZ_ALLOWED = InDomain(VALIDITY, BESKZ_ALLOWED, "MARC", "marc", column="beskz",
                           values=PROCUREMENT_TYPES)
Q_LAND1_TWO_CHARS = TrimmedLength(VALIDITY, LAND1_TWO_CHARS, "KNA1", "kna1", column="land1",
                                  length=2)
Q_MATNR_UNIQUE = UniqueKey(UNIQUENESS, MATNR_UNIQUE, "MARA", "mara", keys=("matnr",))
Q_MAKT_KEY_UNIQUE = UniqueKey(UNIQUENESS, MAKT_KEY_UNIQUE, "MAKT", "makt",
                              keys=("matnr", "spras"))
Q_KUNNR_UNIQUE = UniqueKey(UNIQUENESS, KUNNR_UNIQUE, "KNA1", "kna1", keys=("kunnr",))
Q_MAKT_IN_MARA = References(REFERENTIAL, MAKT_IN_MARA, "MAKT", "makt", keys=("matnr",),
                            parent="mara")
Q_MARC_IN_MARA = References(REFERENTIAL, MARC_IN_MARA, "MARC", "marc", keys=("matnr",),
                            parent="mara")
Q_SOURCE_MARA_PRESENT = PresentInTarget(CONSISTENCY, SOURCE_MARA_PRESENT, "MARA", "src_mara",
                                        keys=("matnr",), target="mara")
Q_NTGEW_MATCHES = MatchesSource(CONSISTENCY, NTGEW_MATCHES, "MARA", "src_mara",
                                keys=("matnr",), target="mara", column="ntgew")

PRESET_CHECKS = (
    Q_MTART_NOT_NULL,
    Q_MEINS_NOT_NULL,
    Q_MAKTX_NOT_NULL,
    Q_NAME1_NOT_NULL,
    Q_MTART_ALLOWED,
    Q_NTGEW_POSITIVE,
    Q_BESKZ_ALLOWED,
    Q_LAND1_TWO_CHARS,
    Q_MATNR_UNIQUE,
    Q_MAKT_KEY_UNIQUE,
    Q_KUNNR_UNIQUE,
    Q_MAKT_IN_MARA,
    Q_MARC_IN_MARA,
    Q_SOURCE_MARA_PRESENT,
    Q_NTGEW_MATCHES,
)

# The row-level presets (one table each, no join).
ROW_LEVEL_PRESETS = PRESET_CHECKS[:8]


def preset_scorecard(tables: MigrationTables) -> DataFrame:
    """The fifteen preset check rows over the given tables."""
    return run_checks(PRESET_CHECKS, tables.as_dict())
