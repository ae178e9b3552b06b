"""Site settings and run options, held as plain Python values.

Settings reach the plans as literals, never as a joined one-row table, so
Catalyst can fold them and push code-prefix filters into the fact scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lookback windows, in days before the index date, of the observation branches.
DIAGNOSIS_LOOKBACK_DAYS = 365
MEDICATION_LOOKBACK_DAYS = 365
LAB_LOOKBACK_DAYS = 60
PROCEDURE_LOOKBACK_DAYS = 0

# Intubation and ventilation procedure codes, written after the site's prefix.
ICD9_PROCEDURE_CODES = ("96.04", "96.70", "96.71", "96.72")
ICD10_PROCEDURE_CODES = ("0BH17EZ",)
ICD10_PROCEDURE_STEMS = ("5A093", "5A094", "5A095")

# The same procedures as unanchored regular expressions (matched after the prefix).
ICD9_PROCEDURE_PATTERN = "96.7[012]"
ICD9_PROCEDURE_EXACT = ("96.04",)
ICD10_PROCEDURE_PATTERN = "5A09[345]"
ICD10_PROCEDURE_EXACT = ("0BH17EZ",)

DIAGNOSIS_CODE_LENGTH = 3
"""Diagnoses are reported as their category: the first three characters."""


@dataclass(frozen=True)
class SiteSettings:
    """The site configuration row, as used by the extract."""

    siteid: str
    include_race: int = 1
    code_prefix_icd9cm: str = "ICD9:"
    code_prefix_icd10cm: str = "ICD10:"
    code_prefix_icd9proc: str = "ICD9PROC:"
    code_prefix_icd10pcs: str = "ICD10PROC:"
    obfuscation_blur: int = 0
    obfuscation_small_count_mask: int = 0
    obfuscation_small_count_delete: int = 0
    obfuscation_demographics: int = 0
    output_as_columns: int = 0
    output_as_csv: int = 1

    @property
    def obfuscation_ok(self) -> bool:
        return all(
            v == 0
            for v in (
                self.obfuscation_blur,
                self.obfuscation_small_count_mask,
                self.obfuscation_small_count_delete,
                self.obfuscation_demographics,
            )
        )


@dataclass(frozen=True)
class ExtractOptions:
    """Choices of one extract run.

    ``course``: ``'dense'`` (every calendar day from the index date) or
    ``'inpatient'`` (hospital days only).  ``mapping``: ``'random'``,
    ``'crosswalk'`` or ``'identity'``.  ``rounding`` of the follow-up days:
    ``'calendar'`` or ``'nearest'``.  ``procedures``: ``'exact'`` or
    ``'regex'``.  ``decimals`` of CSV numbers: ``'fixed'`` or ``'trimmed'``;
    ``csv_with_siteid`` puts the site id first in every CSV line.  Where
    ``output_as_csv`` and ``output_as_columns`` are None, the site's
    configuration decides.
    """

    as_of: dt.date | dt.datetime
    secret: str = ""
    course: str = "dense"
    mapping: str = "random"
    rounding: str = "calendar"
    procedures: str = "exact"
    csv_with_siteid: bool = True
    decimals: str = "fixed"
    save_prefix: str = "P2"
    save_tables: bool = True
    output_as_csv: bool | None = None
    output_as_columns: bool | None = None
    strict_checks: bool = False
    lookbacks: dict = field(default_factory=dict)

    @property
    def as_of_date(self) -> dt.date:
        if isinstance(self.as_of, dt.datetime):
            return self.as_of.date()
        return self.as_of
