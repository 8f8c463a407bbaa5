"""Person history stays right when one id holds most rows and spans many partitions."""

from __future__ import annotations

import datetime as dt

from anonlytics.operators.landing import person_history

UTC = dt.timezone.utc


def _brute_force(rows):
    by_id = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3], r[4] is None, r[4] or "", r[5] is None, r[5] or "")):
        by_id.setdefault(r[0], []).append(r)
    out = []
    for pid, rs in by_id.items():
        starts = [r for i, r in enumerate(rs) if i == 0 or (r[4], r[5]) != (rs[i - 1][4], rs[i - 1][5])]
        for v, r in enumerate(starts):
            nxt = starts[v + 1][1] if v + 1 < len(starts) else None
            out.append((pid, v + 1, r[4], r[5], r[1], nxt, nxt is None))
    return sorted(out, key=repr)


def test_hot_id_history_matches_brute_force(spark, scratch_dir):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = []
    # Made-up rows: id 1 holds most of them, its e-mail flips every seventh step.
    for i in range(2000):
        email = f"a{(i // 7) % 3}@x.test" if i % 50 else None
        rows.append((1, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=5), "f1", email, "555"))
    for pid in range(2, 40):
        for i in range(3):
            rows.append((pid, base + dt.timedelta(days=i), base + dt.timedelta(days=i, minutes=1), "f", f"{pid}@x.test",
                         str(i % 2)))
    rows += rows[:100]
    df = spark.createDataFrame(
        rows, "id long, extracted_ts timestamp, loaded_ts timestamp, source_file string, email string, phone string")
    got = person_history(df, f"{scratch_dir}/work", tracked=("email", "phone"), partitions=16).collect()
    norm = sorted(
        ((r["id"], r["version"], r["email"], r["phone"], r["valid_from"].replace(tzinfo=None),
          r["valid_to"].replace(tzinfo=None) if r["valid_to"] else None, r["is_current"]) for r in got), key=repr)
    naive = [(a, b, c, d, e.astimezone(UTC).replace(tzinfo=None), f.astimezone(UTC).replace(tzinfo=None) if f else None, g)
             for a, b, c, d, e, f, g in _brute_force(rows)]
    assert norm == sorted(naive, key=repr)
    # Versions are numbered without the tracked columns, which may be wide.
    assert not {"email", "phone"} & set(spark.read.parquet(f"{scratch_dir}/work/starts").columns)
