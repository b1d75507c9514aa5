"""Role-dependent masks for person ids and addresses.

Masks produce masked data for publication; they do not enforce access.  Apply
them last, after every join and grouping, because a masked id no longer joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLES = ("admin", "compliance_officer", "data_engineer", "analyst")
FULL_ACCESS_ROLES = ("admin", "compliance_officer")

# Mask texts: the masked person id and the masked address.
MASKED_CPR = "******-****"
MASKED_CPR_SUFFIX = "-****"
MASKED_ADDRESS = "***MASKED***"


def effective_role(role: str) -> str:
    """Roles compare exactly; anything unknown is treated as an analyst."""
    return role if role in ROLES else "analyst"


def mask_cpr(cpr: Column, role: str) -> Column:
    role = effective_role(role)
    if role in FULL_ACCESS_ROLES:
        return cpr
    if role == "data_engineer":
        return F.concat(F.substring(cpr, 1, 6), F.lit(MASKED_CPR_SUFFIX))
    return F.lit(MASKED_CPR)


def mask_address(address: Column, role: str) -> Column:
    if effective_role(role) in FULL_ACCESS_ROLES:
        return address
    return F.lit(MASKED_ADDRESS)
