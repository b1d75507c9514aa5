"""Person and company id rules and member profiling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus-11 weights of the 8-digit company id (CVR), first digit first.
CVR_WEIGHTS = (2, 7, 6, 5, 4, 3, 2, 1)

CPR_PATTERN = r"^[0-9]{6}-[0-9]{4}$"
CVR_PATTERN = r"^[0-9]{8}$"

# First digit of a postal code -> region.
REGION_BY_FIRST_DIGIT = {
    "1": "Capital Region",
    "2": "Capital Region",
    "3": "Zealand",
    "4": "Zealand",
    "5": "Southern Denmark",
    "6": "Central Denmark",
    "7": "Central Denmark",
    "8": "North Denmark",
    "9": "North Denmark",
}

# Weights of the member completeness score, per non-NULL field.
QUALITY_WEIGHTS = (
    ("cpr_number", "0.25"),
    ("first_name", "0.15"),
    ("last_name", "0.15"),
    ("birth_date", "0.20"),
    ("postal_code", "0.15"),
    ("city", "0.10"),
)


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def is_valid_record(cpr: Column, first: Column, last: Column) -> Column:
    """FALSE for a CPR not 11 long or without a hyphen, or a missing name.

    Unknown conditions fall through, so a NULL CPR with both names is TRUE.
    """
    bad = (F.length(cpr) != 11) | ~cpr.contains("-") | first.isNull() | last.isNull()
    return F.when(bad, F.lit(False)).otherwise(F.lit(True))


def age_group(age: Column) -> Column:
    return (
        F.when(age < 30, "18-29")
        .when(age < 50, "30-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )


def region(postal_code: Column) -> Column:
    first = F.substring(postal_code, 1, 1)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for digit, name in REGION_BY_FIRST_DIGIT.items():
        expr = expr.when(first == digit, name)
    return expr.otherwise("Unknown")


def data_quality_score() -> Column:
    """Sum of the weights of non-NULL fields, summed exactly, then as a double."""
    total = F.lit(0).cast("decimal(3,2)")
    for column, weight in QUALITY_WEIGHTS:
        total = total + F.when(F.col(column).isNotNull(), F.lit(weight).cast("decimal(3,2)")).otherwise(
            F.lit(0).cast("decimal(3,2)")
        )
    return total.cast("double")


def cpr_format_ok(cpr: Column) -> Column:
    return F.coalesce((F.length(cpr) == 11) & cpr.rlike(CPR_PATTERN), F.lit(False))


def cpr_date_ok(cpr: Column) -> Column:
    """The six leading digits (day, month, two-digit year) form a real date.

    Every two-digit year exists in some century; 29 February needs a leap year
    in one of them, which year 2000 (``yy = 00``) or any year divisible by 4
    provides, so the test uses the century 2000-2099.
    """
    day = F.substring(cpr, 1, 2)
    month = F.substring(cpr, 3, 2)
    year = F.concat(F.lit("20"), F.substring(cpr, 5, 2))
    parsed = F.try_to_date(F.concat(year, F.lit("-"), month, F.lit("-"), day), "yyyy-MM-dd")
    return cpr_format_ok(cpr) & F.coalesce(parsed.isNotNull(), F.lit(False))


def cpr_birth_date_matches(cpr: Column, birth_date: Column) -> Column:
    return cpr_date_ok(cpr) & F.coalesce(F.date_format(birth_date, "ddMMyy") == F.substring(cpr, 1, 6), F.lit(False))


def cpr_gender_matches(cpr: Column, gender: Column) -> Column:
    last_digit = F.substring(cpr, 11, 1).try_cast("int")
    expected = F.when(last_digit % 2 == 1, "M").otherwise("F")
    return cpr_format_ok(cpr) & F.coalesce(gender == expected, F.lit(False))


def cvr_format_ok(cvr: Column) -> Column:
    return F.coalesce((F.length(cvr) == 8) & cvr.rlike(CVR_PATTERN), F.lit(False))


def cvr_checksum_ok(cvr: Column) -> Column:
    weighted = sum(
        F.substring(cvr, i + 1, 1).try_cast("int") * F.lit(w) for i, w in enumerate(CVR_WEIGHTS)
    )
    return cvr_format_ok(cvr) & F.coalesce(F.when(cvr_format_ok(cvr), weighted % 11 == 0), F.lit(False))
