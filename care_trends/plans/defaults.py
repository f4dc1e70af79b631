"""Default parameters for the named queries, fixed so that results are reproducible."""

from datetime import date

RUN_DATE = date(2026, 9, 15)
ORG_CODE = "QX7H"
