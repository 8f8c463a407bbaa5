"""Records with undeclared, changing fields: found, masked and widened the same in any order of batches."""

from __future__ import annotations

from itertools import permutations

from anonlytics.operators.open_records import add_records, read_records

# All records are made up for this test.
BATCHES = {
    "a": ['{"id": 1, "email": "a@b.test", "address": {"id": 5, "city": "Rome"}}', '{"id": 2}'],
    "b": ['{"id": 3, "phone": "555", "address": {"id": "5b", "zipcode": "1", "contact": {"phone": "1", "email": "x@y.test"}}, "tags": ["t"]}'],
    "c": ['{"id": 4.5, "birthday": "1980-01-01", "address": {"contact": {}}}', '{"id": 4.5, "birthday": "1980-01-01", "address": {"contact": {}}}'],
}


def rows_of(table):
    return sorted(repr(sorted(r.asDict().items())) for r in table.collect())


def test_any_order_of_batches_gives_the_same_table(spark, scratch_dir):
    frames = {k: spark.createDataFrame([(v,) for v in values], "value string") for k, values in BATCHES.items()}
    tables = []
    for number, order in enumerate(permutations(BATCHES)):
        add_records(frames[order[1]], f"{scratch_dir}/{number}", order[0])  # wrong records, replaced below
        for batch in order:
            add_records(frames[batch], f"{scratch_dir}/{number}", batch)
        tables.append(read_records(spark, f"{scratch_dir}/{number}"))
    assert len({tuple(rows_of(t)) for t in tables}) == 1
    by_id = {r["id"]: r for r in tables[0].collect()}
    assert tables[0].count() == 5 and set(by_id) == {1.0, 2.0, 3.0, 4.5}
    assert (by_id[1]["email_domain"], by_id[1]["address_id"], by_id[1]["address_city"], by_id[1]["phone"]) == ("b.test", "5", "Rome", "****")
    assert by_id[1]["address_zipcode"] == "****" and by_id[1]["address_contact_phone"] is None
    assert by_id[2]["address_zipcode"] is None and by_id[2]["phone"] == "****"
    assert (by_id[3]["address_id"], by_id[3]["address_contact_email_domain"], by_id[3]["tags"]) == ("5b", "y.test", ["t"])
    assert by_id[4.5]["address_contact_phone"] == "****" and by_id[4.5]["age_range"] == "[41-50]"


def test_new_and_widened_fields_are_reported(spark, scratch_dir):
    changes = [{(r["field"], r["change"]) for r in add_records(spark.createDataFrame([(v,) for v in values], "value string"), scratch_dir, k).collect()}
               for k, values in BATCHES.items()]
    assert ("id", "new") in changes[0] and ("address.id", "widened") in changes[1] and ("address.contact.phone", "new") in changes[1]
    assert ("id", "widened") in changes[2] and ("address.city", "new") not in changes[1] | changes[2]
    assert spark.read.parquet(f"{scratch_dir}/changes").count() == sum(map(len, changes))
    assert read_records(spark, f"{scratch_dir}/none").isEmpty()
