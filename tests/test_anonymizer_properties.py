"""On generated person records, no raw identifying value survives anonymization."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from anonlytics.plans.demographics import anonymized_flat
from anonlytics.sources.tables import PERSON

text = st.one_of(st.none(), st.text(min_size=0, max_size=12))
# Made-up person records with arbitrary text in every identifying field.
persons = st.lists(
    st.tuples(
        st.integers(1, 10**9), text, text, text, text, text, text,
        st.one_of(st.none(), st.tuples(st.integers(0, 99), text, text, text, text, text, text, text,
                                       st.one_of(st.none(), st.tuples(st.floats(-90, 90), st.floats(-180, 180))))),
        text, text,
    ),
    min_size=1, max_size=30,
)

MASKED = ["firstname", "lastname", "phone", "address_street", "address_streetName", "address_buildingNumber",
          "address_zipcode", "address_coordinates_latitude", "address_coordinates_longitude"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(persons)
def test_masked_columns_hold_only_the_mask(spark, rows):
    df = spark.createDataFrame(rows, PERSON)
    out = anonymized_flat(df).collect()
    assert len(out) == len(rows)
    for raw, row in zip(rows, out):
        address = raw[7]
        for c in MASKED:
            parent_null = c.startswith("address") and (address is None or ("coordinates" in c and address[8] is None))
            assert row[c] == (None if parent_null else "****"), c
        assert "email" not in row.asDict() and "birthday" not in row.asDict()
        email = raw[3]
        if email is not None:
            assert row["email_domain"] == email.rsplit("@", 1)[-1]
