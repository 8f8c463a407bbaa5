"""The four demographic questions as Spark SQL text over a temporary view.

For users who keep their questions as SQL: the anonymized table is registered as
a view and each statement runs through ``spark.sql``; Catalyst plans it exactly as
the DataFrame version. ``QUALIFY`` is not Spark SQL, so the ranked question
filters the rank in an outer query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW = "df_anonymized_persons"

GERMAN_GMAIL_SHARE = f"""
SELECT try_divide(
           CAST(count_if(lower(address_country) = 'germany' AND startswith(lower(email_domain), 'gmail.')) AS DOUBLE)
           * 100.0D,
           CAST(count(*) AS DOUBLE)) AS german_gmail_users_percentage
FROM {VIEW}
"""

TOP_GMAIL_COUNTRIES_RANKED = f"""
SELECT country, rank FROM (
    SELECT lower(address_country) AS country, rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM {VIEW}
    WHERE startswith(lower(email_domain), 'gmail.')
    GROUP BY 1
) WHERE rank <= 3
"""

TOP_GMAIL_COUNTRIES_LIMIT = f"""
SELECT lower(address_country) AS country, count(*) AS gmail_users_count
FROM {VIEW}
WHERE startswith(lower(email_domain), 'gmail.')
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
LIMIT 3
"""

PERSONS_OVER_60 = f"""
SELECT count_if(try_cast(regexp_extract(age_range, '^\\\\[([0-9]+)-', 1) AS INT) > 60) AS count_people_over_60
FROM {VIEW}
"""


def sql_answers(flat: DataFrame) -> dict[str, DataFrame]:
    """Register ``flat`` as the view and return the four answers as DataFrames."""
    flat.createOrReplaceTempView(VIEW)
    spark = flat.sparkSession
    return {
        "country_provider_share": spark.sql(GERMAN_GMAIL_SHARE),
        "top_countries_ranked": spark.sql(TOP_GMAIL_COUNTRIES_RANKED),
        "top_countries_limit": spark.sql(TOP_GMAIL_COUNTRIES_LIMIT),
        "count_over_age": spark.sql(PERSONS_OVER_60),
    }


# All four answers in one table, for any country, provider and number of places.
DEMOGRAPHIC_ANSWERS = f"""
WITH persons AS (
    SELECT lower(address_country) AS country, age_range,
           coalesce(startswith(lower(email_domain), concat(lower(:provider), '.')), false) AS is_user
    FROM {VIEW}
), users AS (
    SELECT country, count(*) AS users FROM persons WHERE is_user GROUP BY country
), places AS (
    SELECT country, CAST(users AS DOUBLE) AS users, rank() OVER (ORDER BY users DESC) AS with_ties,
           row_number() OVER (ORDER BY users DESC, country ASC NULLS LAST) AS without_ties
    FROM users
)
SELECT 'german_gmail_pct' AS metric, 1 AS position, CAST(NULL AS STRING) AS label,
       try_divide(100.0D * count_if(is_user AND country = lower(:country)), count(*)) AS value FROM persons
UNION ALL SELECT 'top_ranked', with_ties, country, users FROM places WHERE with_ties <= :k
UNION ALL SELECT 'top_limit', without_ties, country, users FROM places WHERE without_ties <= :k
UNION ALL SELECT 'over_60', 1, NULL,
       CAST(count_if(try_cast(regexp_extract(age_range, '^\\\\[([0-9]+)-', 1) AS INT) > 60) AS DOUBLE) FROM persons
"""


def select_from(flat: DataFrame, statement: str, **parameters) -> DataFrame:
    """Run any SELECT over ``flat``, which the statement calls ``df_anonymized_persons``."""
    flat.createOrReplaceTempView(VIEW)
    return flat.sparkSession.sql(statement, args=parameters)
