"""Column -> Column building blocks."""

from anonlytics.functions.persons import (
    age_band,
    age_on,
    age_years,
    band_lower_bound,
    band_of_age,
    birthday_verdict,
    country_key,
    domain_key,
    email_domain,
    is_provider,
    parse_birth_date,
    utc_day,
    with_age,
    with_birth_date,
)

__all__ = [
    "age_band",
    "age_on",
    "age_years",
    "band_lower_bound",
    "band_of_age",
    "birthday_verdict",
    "country_key",
    "domain_key",
    "email_domain",
    "is_provider",
    "parse_birth_date",
    "utc_day",
    "with_age",
    "with_birth_date",
]
