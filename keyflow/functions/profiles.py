"""Fields of ``k=v,k=v`` user profile text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_PREFIX = "Email="


def profile_fields(value: Column) -> Column:
    """The ','-separated pieces of a profile, empty pieces kept."""
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    """Number of ','-separated pieces; an empty profile has one."""
    return F.size(profile_fields(value))


def has_email(value: Column) -> Column:
    """True when some field starts with ``Email=`` and has text after it."""
    return F.exists(profile_fields(value),
                    lambda f: f.startswith(EMAIL_PREFIX) & (F.length(f) > len(EMAIL_PREFIX)))


def email_domain(value: Column) -> Column:
    """Lower-cased text after the last '@' of the first ``Email=`` field.

    Null when there is no such field, no '@' or no text after it.
    """
    field = F.get(F.filter(profile_fields(value), lambda f: f.startswith(EMAIL_PREFIX)), 0)
    email = F.substring(field, len(EMAIL_PREFIX) + 1, 1 << 30)
    domain = F.substring_index(email, "@", -1)
    return F.when(F.contains(email, F.lit("@")) & (F.length(domain) > 0), F.lower(domain))
