"""Column expressions for person attributes.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.settings import DEFAULT_AS_OF

# A birth date is accepted only as yyyy-M-d: four-digit year (not 0000), one- or
# two-digit month and day, nothing before or after.
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Label of the first age band; every later band is '[<10d+1>-<10d+10>]'.
FIRST_BAND = "[01-10]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Text after the last '@'; the whole value when there is none; NULL stays NULL."""
    return F.substring_index(_col(email), "@", -1)


def domain_key(email: Column | str) -> Column:
    """Lower-cased e-mail domain, the grouping key of domain counts."""
    return F.lower(email_domain(email))


def is_provider(domain: Column | str, provider: str = "gmail") -> Column:
    """True when a domain belongs to ``provider``: lower(domain) starts with '<provider>.'.

    'GMail.DE' belongs to gmail; 'gmailx.example' and 'mail.gmail.example' do not.
    NULL gives NULL, which filters and ``count_if`` treat as no match.
    """
    return F.lower(_col(domain)).startswith(provider.lower() + ".")


def trim_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks at both ends."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def country_key(country: Column | str) -> Column:
    """Lower-cased, untrimmed country name: case variants merge, blanks do not."""
    return F.lower(_col(country))


def parse_birth_date(text: Column | str) -> Column:
    """A DATE for text shaped yyyy-M-d that names a real calendar date, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "yyyy-M-d"))


def age_on(birth: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Completed years from a DATE to ``as_of``; NULL for NULL or a date after as_of.

    Both dates are read as yyyymmdd numbers, whose difference divided by 10000
    counts completed years: a 29 February birthday ages on 1 March in common years.
    """
    as_of_num = as_of.year * 10000 + as_of.month * 100 + as_of.day
    birth_num = F.year(birth) * 10000 + F.month(birth) * 100 + F.dayofmonth(birth)
    years = F.floor((F.lit(as_of_num) - birth_num) / 10000).cast("int")
    return F.when(birth <= F.lit(as_of), years)


def age_years(birthday: Column | str, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Age in completed years from birthday text; NULL when missing, malformed or future."""
    return age_on(parse_birth_date(birthday), as_of)


def band_of_age(age: Column) -> Column:
    """Ten-year band label: 0-10 give '[01-10]', 11-20 '[11-20]', 61 '[61-70]', ...; NULL for NULL."""
    low = F.floor((age - 1) / 10).cast("int") * 10 + 1
    return F.when(age <= 10, F.lit(FIRST_BAND)).when(age > 10, F.format_string("[%d-%d]", low, low + 9))


def age_band(birthday: Column | str, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Age band label of birthday text, NULL for a NULL or invalid birthday."""
    return band_of_age(age_years(birthday, as_of))


def band_lower_bound(band: Column | str) -> Column:
    """The number after '[' in a band label, as INT; NULL when the label has none."""
    return F.regexp_extract(_col(band), r"^\[([0-9]+)-", 1).try_cast("int")


def birthday_verdict(birthday: Column | str, as_of: dt.date = DEFAULT_AS_OF, birth: Column | None = None) -> Column:
    """'null', 'malformed', 'future' or 'ok' for birthday text.

    ``birth`` may name the already parsed date (see ``with_birth_date``) so the
    text is not parsed again.
    """
    b = _col(birthday)
    d = birth if birth is not None else parse_birth_date(b)
    return (
        F.when(b.isNull(), F.lit("null"))
        .when(d.isNull(), F.lit("malformed"))
        .when(d > F.lit(as_of), F.lit("future"))
        .otherwise(F.lit("ok"))
    )


def with_birth_date(df: DataFrame, birthday: str = "birthday", name: str = "__birth") -> DataFrame:
    """Adds the parsed birth date as a column of its own.

    Rules that use the date several times then read a column: Catalyst keeps an
    expensive expression that is referenced more than once in its own projection
    instead of inlining it, so the text is matched and parsed once per row.
    """
    return df.withColumn(name, parse_birth_date(F.col(birthday)))


def with_age(df: DataFrame, birthday: str = "birthday", as_of: dt.date = DEFAULT_AS_OF,
             name: str = "__age") -> DataFrame:
    """Adds the age in completed years (NULL when the birthday is missing, invalid or future)."""
    staged = with_birth_date(df, birthday, "__birth")
    return staged.withColumn(name, age_on(F.col("__birth"), as_of)).drop("__birth")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of the columns' JSON form (NULLs written out): equal rows, equal hashes.

    Grouping by this 64-character key instead of the columns themselves moves a
    fixed, small key through the shuffle however wide the rows are.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"}), 256)
