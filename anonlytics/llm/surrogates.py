"""Replacing personal data in texts by made-up values of the same kind.

E-mail addresses, phone, card, bank account and social security numbers, IP addresses, access keys,
passwords and titled names are found by pattern; names found in a document are also replaced where it mentions them without a title.
Each distinct value gets one surrogate, derived from the value with a secret key, so that the same
person or account stays recognisable throughout the corpus, also where an address is written in
other case or a number with other separators. A surrogate keeps its
value's format: digits stay digits, letters keep their case, names keep their script and gender.
Only where a format has too few free values, surrogates grow longer.

Two values never share a surrogate, and no surrogate equals a value found in the corpus: values
whose surrogate is taken are drawn again until none is left. Everything is a built-in Spark
expression; only texts that hold personal data are shuffled. The values found, and which surrogate
stands for which, are written to the work folder only while a run needs them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize, remove_written

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|г-н|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа"
_TITLE = rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? "
# Further words of a name; a title starts the next name.
_MORE_NAMES = rf"(?: (?!(?:{MALE_TITLES}|{FEMALE_TITLES})(?!\p{{L}}))\p{{Lu}}[\p{{L}}'-]+){{0,2}}"
_SECRET = r"(?<!\w)(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?"
# International calling codes; none starts another one.
_COUNTRY = (r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
            r"|2[1-689]\d|3[578]\d|42\d|5[09]\d|6[7-9]\d|8[035789]\d|9[679]\d)[ .-]?")
_HEX = "[0-9A-Fa-f]{1,4}"

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": rf"{_SECRET}[^\s\"']+|(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ipv6": rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "social": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "phone": rf"(?<![\w+]){_COUNTRY}(?:\(\d{{2,4}}\)|\d{{2,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "name": rf"{_TITLE}\p{{Lu}}[\p{{L}}'-]+{_MORE_NAMES}",
}
# Most start where a word does, which spares most positions of a text. An IP address may also follow
# a letter or underscore, and a titled name a digit or underscore.
PERSONAL_DATA = (rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"
                 rf"|(?=\d)(?<=[A-Za-z_]){PATTERNS['ip']}|(?<=[\d_]){PATTERNS['name']}")
# What a surrogate takes over unchanged: what says which kind of value follows.
_LEAD = rf"^(?:{_TITLE}|{_SECRET}|AKIA|{_COUNTRY})"
KEY_SETTING = "spark.anonlytics.surrogateKey"

# Consonants and vowels from which names of a script are made.
_NAME_LETTERS = {"cyrillic": ("бвгдзклмнпрст", "аеио"), "greek": ("βγδκλμνπρστ", "αειο"), "latin": ("bdfgklmnprstvz", "aeiou")}
# Letters from which those outside ASCII are replaced; scripts not named here get Latin ones.
_ALPHABETS = {r"\p{IsCyrillic}": "абвгдежзийклмнопрстуфхцчшщыэюя", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
              r"[\p{L}\p{M}]": "abcdefghijklmnopqrstuvwxyz"}
_SYMBOLS = "!#$%&*+-=?@^_~"


def _pick(seed: Column, position: Column, letters: Column | str) -> Column:
    """One of ``letters``, drawn from the seed for this position."""
    letters = F.lit(letters) if isinstance(letters, str) else letters
    return F.substring(letters, (F.pmod(F.xxhash64(seed, position), F.length(letters)) + 1).cast("int"), F.lit(1))


def _same_format(value: Column, seed: Column) -> Column:
    """``value`` with each digit and letter replaced by another of its class; without any, each symbol."""
    small = F.when(value.rlike("^[0-9a-f:]+$"), "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")
    only_symbols = ~value.rlike(r"[\p{L}\p{M}\p{N}]")

    def other(c: Column, i: Column) -> Column:
        drawn = F.when(c.rlike(r"\p{N}"), _pick(seed, i, "0123456789"))
        for script, letters in _ALPHABETS.items():
            drawn = drawn.when(c.rlike(script), F.when(c == F.lower(c), _pick(seed, i, letters)).otherwise(F.upper(_pick(seed, i, letters))))
        return drawn.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(c.between("0", "9"), _pick(seed, i, "0123456789"))
        .when(c.between("a", "z"), _pick(seed, i, small))
        .when(c.between("A", "Z"), _pick(seed, i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        .when(only_symbols | (c < " "), _pick(seed, i, _SYMBOLS))
        .when(c > "\x7f", other(c, i))
        .otherwise(c))), "")


def _name(value: Column, kind: Column, seed: Column, attempt: int) -> Column:
    """A name in the script of ``value``; a woman's given name ends in a vowel, others do not."""
    def spell(consonants: str, vowels: str) -> Column:
        letters = [_pick(seed, F.lit(i), (consonants, vowels)[i % 2]) for i in range(4 + 2 * attempt)]
        return F.initcap(F.concat(*letters, F.when(kind == "female", F.lit(vowels[0])).otherwise(
            _pick(seed, F.lit(-1), consonants))))

    return (F.when(value.rlike(r"\p{IsCyrillic}"), spell(*_NAME_LETTERS["cyrillic"]))
            .when(value.rlike(r"\p{IsGreek}"), spell(*_NAME_LETTERS["greek"]))
            .otherwise(spell(*_NAME_LETTERS["latin"])))


def _account(value: Column, seed: Column) -> Column:
    """Another account number (IBAN) of the same country and format, with valid check digits."""
    country, number = F.substring(value, 1, 2), _same_format(F.substring(value, F.lit(5), F.length(value)), seed)
    # Letters count as 10 to 35.
    digits = F.array_join(F.transform(F.split(F.concat(number, country, F.lit("00")), ""), lambda c: F.when(
        c.between("A", "Z"), (F.ascii(c) - 55).cast("string")).otherwise(c)), "")
    check = F.coalesce(98 - digits.try_cast("decimal(38,0)") % 97, F.lit(0)).cast("int")
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), number)


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th surrogate of a value of this kind."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    longer = F.concat(F.lit(""), *(_pick(seed, F.lit(-i - 1), "abcdefghijklmnopqrstuvwxyz") for i in range(attempt)))
    address = F.concat(longer, _same_format(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), seed), ending)
    # Further characters of the value's own class, so that each attempt has more values to draw from.
    more = F.repeat(F.regexp_extract(value, r"[\p{L}\p{N}]|^[^\p{L}\p{N}]+$", 0), F.lit(attempt))
    return (F.when(kind == "ip", F.array_join(octets, "."))
            .when(kind == "email", address)
            .when(kind == "iban", _account(value, seed))
            .when(kind.isin("male", "female", "family"), _name(value, kind, seed, attempt))
            .otherwise(_same_format(F.concat(value, more), seed)))


def draw_surrogates(values: DataFrame, key: str, work_dir: str) -> DataFrame:
    """(kind, value, surrogate) for each distinct row of ``values`` (kind, value), all surrogates distinct.

    The result is read from ``work_dir``, which the caller removes once it is no longer needed.
    """
    waiting, settled, attempt = values, None, 0
    while attempt == 0 or not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        taken = values.select(F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        owners = (drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"))
                  .join(taken, "surrogate", "left_anti").select("owner.*", "surrogate"))
        new = materialize(owners, f"{work_dir}/surrogates={attempt}")
        waiting = materialize(waiting.join(new, ["kind", "value"], "left_anti"), f"{work_dir}/waiting={attempt}")
        settled = new if settled is None else settled.union(new)
        attempt += 1
    return settled


def _same_value(kind: Column, value: Column) -> Column:
    """What all spellings of a value have in common."""
    return (F.when(kind.isin("email", "ipv6"), F.lower(value)).when(kind == "iban", F.replace(value, F.lit(" ")))
            .when(kind == "number", F.regexp_replace(value, "[^0-9]", "")).otherwise(value))


def _as_written(kind: Column, value: Column, new: Column) -> Column:
    """``new`` with the capitals of an address or the separators of a number ``value``."""
    longer = F.length(new) - F.length(value)
    address = F.array_join(F.transform(F.split(new, ""), lambda c, i: F.when(
        (i >= longer) & F.substring(value, i - longer + 1, F.lit(1)).between("A", "Z"), F.upper(c)).otherwise(c)), "")
    digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", ""))
    number = F.concat(
        F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
            c.between("0", "9"), F.substring(new, digits(F.substring(value, F.lit(1), i + 1)), F.lit(1))).otherwise(c)), ""),
        F.substring(new, digits(value) + 1, F.length(new)))
    account = F.when(value.contains(" "), F.regexp_replace(new, "(.{4})(?=.)", "$1 ")).otherwise(new)
    return F.when(kind == "email", address).when(kind == "number", number).when(kind == "iban", account).otherwise(new)


def _part(lead: Column, kind: Column, value: Column, tail: Column) -> Column:
    return F.named_struct(F.lit("lead"), lead, F.lit("kind"), kind, F.lit("value"), value, F.lit("tail"), tail)


def _name_parts(match: Column) -> Column:
    """One part per word of a titled name; what follows the name in a word, as in "Holm's", is its tail."""
    lead = F.regexp_extract(match, f"^{_TITLE}", 0)
    words = F.split(F.substring(match, F.length(lead) + 1, F.length(match)), " ")
    given = F.when(match.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "female").otherwise("male")
    ending = r"(?:'s|['-]+)$"
    return F.transform(words, lambda w, i: _part(
        F.when(i == 0, lead).otherwise(" "), F.when(i == F.size(words) - 1, "family").otherwise(given),
        F.regexp_replace(w, ending, ""), F.regexp_extract(w, ending, 0)))


def _names(matches: Column) -> Column:
    """The parts of all titled names among ``matches``."""
    return F.flatten(F.transform(F.filter(matches, lambda m: m.rlike(f"^{_TITLE}")), _name_parts))


def _parts(match: Column, names: Column) -> Column:
    """The values within one match: (lead, kind, value, tail); names give one value per word.

    ``names`` are the parts of the document's titled names, one of which an untitled name repeats.
    """
    lead = F.regexp_extract(match, _LEAD, 0)
    value = F.substring(match, F.length(lead) + 1, F.length(match))
    kind = F.when(match.rlike(r"^[\p{L}'-]+$"), F.get(F.filter(names, lambda n: n["value"] == match), F.lit(0))["kind"]).otherwise("number")
    for name in ("ip", "ipv6", "iban", "secret", "email"):
        kind = F.when(match.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return F.when(match.rlike(f"^{_TITLE}"), _name_parts(match)).otherwise(F.array(_part(lead, kind, value, F.lit(""))))


def _with_matches(docs: DataFrame) -> DataFrame:
    """Add ``pattern``, which finds a document's personal data and all mentions of its titled names, and ``matches``."""
    found = docs.withColumn("matches", F.regexp_extract_all("text", F.lit(PERSONAL_DATA), F.lit(0)))
    # Longer names come before those that they start with.
    names = F.sort_array(F.array_distinct(F.transform(_names(F.col("matches")), lambda n: n["value"])), asc=False)
    named = found.withColumn("names", F.array_join(F.filter(names, lambda n: F.length(n) > 1), "|"))
    pattern = F.when(F.col("names") == "", PERSONAL_DATA).otherwise(
        F.concat(F.lit(rf"{PERSONAL_DATA}|(?<!\p{{L}})(?:"), "names", F.lit(r")(?!\p{L})")))
    return named.withColumn("pattern", pattern).withColumn("matches", F.when(F.col("names") == "", F.col("matches")).otherwise(
        F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))).drop("names")


def _with_surrogates(docs: DataFrame, key: str, work_dir: str) -> DataFrame:
    """``docs``, all of which hold personal data, with surrogates; reads tables that it writes to ``work_dir``."""
    digest = F.sha2(F.array_join("matches", "\0"), 256)
    found = materialize(
        _with_matches(docs.select("text")).select(digest.alias("matches_key"), "matches")
        .groupBy("matches_key").agg(F.first("matches").alias("matches")), f"{work_dir}/found")
    parts = (found.select("matches_key", _names(F.col("matches")).alias("names"), F.posexplode("matches").alias("match_no", "match"))
             .select("matches_key", "match_no", F.posexplode(_parts(F.col("match"), F.col("names"))).alias("part_no", "part"))
             .select("matches_key", "match_no", "part_no", "part.lead", "part.kind", F.col("part.value").alias("written"), "part.tail")
             .withColumn("value", _same_value(F.col("kind"), F.col("written"))))
    values = materialize(parts.select("kind", "value").distinct(), f"{work_dir}/values")
    new = F.concat("lead", _as_written(F.col("kind"), F.col("written"), F.col("surrogate")), "tail")
    replaced = parts.join(draw_surrogates(values, key, work_dir), ["kind", "value"]).groupBy("matches_key").agg(
        F.array_sort(F.collect_list(F.struct("match_no", "part_no", new.alias("new")))).alias("parts"))
    rows = _with_matches(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")).select(
        "document", digest.alias("matches_key"), F.split("text", F.col("pattern"), -1).alias("pieces"))
    # Parts come in text order; a NUL stands before the first part of each match.
    by_match = F.transform(F.col("parts"), lambda p: F.concat(F.when(p["part_no"] == 0, "\0").otherwise(""), p["new"]))
    news = F.slice(F.split(F.array_join(by_match, ""), "\0"), 2, F.size("parts"))
    new_text = F.array_join(F.zip_with("pieces", news, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return rows.join(replaced, "matches_key").select(
        *(new_text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns))


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with all its columns, and surrogates in place of the personal data in ``text``.

    With the same ``key``, later runs draw the same surrogates (a clash aside); without one, the
    session setting ``spark.anonlytics.surrogateKey`` is used, or else a new key that nobody
    learns. Changed documents are written at once; what the run noted about the values found is then
    removed, also after an error. Texts without personal data, empty and NULL ones included, stay
    as they are, as do all other columns. Repeated rows stay repeated; an empty table stays empty.
    """
    spark = docs.sparkSession
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    personal = F.coalesce(F.col("text").rlike(PERSONAL_DATA), F.lit(False))
    work_dir = new_job_dir(spark, "personal_data")
    try:
        changed = materialize(_with_surrogates(docs.where(personal), key, work_dir), new_job_dir(spark, "changed_documents"))
    finally:
        remove_written(spark, work_dir)
    return docs.where(~personal).union(changed)
