"""A made-up persons API for tests: every page holds the requested number of invented persons."""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import parse_qs, urlparse


def pages(url: str, timeout_s: float) -> tuple[int, str]:
    q = parse_qs(urlparse(url).query)
    n = int(q["_quantity"][0])
    start = q["_birthday_start"][0]
    data = [{"id": i, "email": f"p{i}@gmail.com", "birthday": start} for i in range(1, n + 1)]
    return 200, json.dumps({"status": "OK", "code": 200, "total": n, "data": data})


def persons_born(day: dt.date) -> int:
    """How many persons the API below holds for a birth date; 1990-03-05 has very many."""
    return 25 if day == dt.date(1990, 3, 5) else day.toordinal() * 7 % 4


def capped_pages(url: str, timeout_s: float) -> tuple[int, str]:
    """Invented persons born in the asked window; an answer never holds more than 10 and doesn't say if it was cut."""
    q = parse_qs(urlparse(url).query)
    day, end = (dt.date.fromisoformat(q[k][0]) for k in ("_birthday_start", "_birthday_end"))
    data = []
    while day <= end:
        data += [{"id": day.toordinal() * 100 + i, "birthday": day.isoformat()} for i in range(persons_born(day))]
        day += dt.timedelta(days=1)
    return 200, json.dumps({"status": "OK", "code": 200, "data": data[:min(10, int(q["_quantity"][0]))]})


def down_after_1989(url: str, timeout_s: float) -> tuple[int, str]:
    """The same API while it answers only for births before 1990."""
    return (500, "") if "_birthday_end=199" in url else capped_pages(url, timeout_s)
