"""Replaces personal data by surrogates that read like the original.

Every detected entity gets a surrogate of its own kind: an e-mail address
keeps its separators and letter case, a phone or card number its length and
punctuation (a card number its check-digit validity too), an IP address stays
one, and a name after a title keeps its script and the title's gender.  Names
that a title gave away are replaced wherever else the same text has them.

Surrogates come from a secret key and the entity alone, so an entity has the
same surrogate in all documents.  The table of all surrogates is checked:
whoever would share a surrogate with another entity, or get one that is itself
a real entity of the corpus, draws again.

Only DataFrame functions are used, and only texts with entities are shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

# Titles that announce a name, by the gender that they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Г-жа", "г-жа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Г-н", "г-н"],
    "": ["Dr", "Prof"],
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
# An apostrophe belongs to a name unless it begins the ending of a genitive.
_APOSTROPHE = r"['’](?!s(?!\p{L}))\p{L}+"
_NAME = rf"\p{{Lu}}(?:\p{{L}}+|{_APOSTROPHE})(?:{_APOSTROPHE})*(?:-\p{{Lu}}\p{{L}}+)?"
# A whole word that could be a name.
WORD = rf"(?<![\p{{L}}\p{{N}}_]){_NAME}(?![\p{{L}}\p{{N}}_])"

# What is detected, in order of precedence where several begin at one place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,63}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
             r"|(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Syllables of made-up names by script, one per hexadecimal digit.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "je", "ki", "lo", "ma", "ne", "pi", "ro", "sa", "te", "vi", "zo"],
    "cyrillic": ["ба", "де", "фи", "го", "ха", "же", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "ви", "зо"],
}
# Endings of made-up given names by script and gender.
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "rd", ("latin", ""): "l",
           ("cyrillic", "f"): "на", ("cyrillic", "m"): "рд", ("cyrillic", ""): "л"}


DIGITS = ["card", "phone", "ssn"]


def weave(gaps: Column, pieces: Column) -> Column:
    """Put ``pieces`` back between the ``gaps`` that are left where a text was split."""
    joined = F.transform(gaps, lambda gap, i: F.concat(F.when(i > 0, F.get(pieces, i - 1)).otherwise(""), gap))
    return F.array_join(joined, "")


def rename(text: Column, names: Column, new: Column) -> Column:
    """``text`` with each whole word that is among ``names`` replaced by the entry of ``new`` at the same place."""
    # zip_with reads both arrays once; the last stretch between words has no word after it.
    return F.array_join(F.zip_with(
        F.split(text, WORD, -1), F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda gap, word: F.concat(gap, F.coalesce(F.get(new, F.array_position(names, word).cast("int") - 1), word, F.lit("")))), "")


def kind_of(mention: Column) -> Column:
    """The first kind whose pattern matches the mention as a whole."""
    return F.coalesce(*[F.when(mention.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def entities_in(mention: Column, kind: Column) -> Column:
    """The entities of a mention as (kind, value, gender), without case or punctuation.

    Names are split into given name and surname, so that a surname alone gets
    the same surrogate as inside a full name.  Their capitals don't matter.
    """
    def entity(kind: Column | str, value: Column, gender: str | Column = "") -> Column:
        lit = [F.lit(x) if isinstance(x, str) else x for x in (kind, gender)]
        return F.struct(lit[0].alias("kind"), value.alias("value"), lit[1].alias("gender"))

    words = F.split(mention, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    gender = F.when(title.isin(TITLES["f"]), "f").when(title.isin(TITLES["m"]), "m").otherwise("")
    surname = entity("surname", F.lower(F.element_at(words, -1)))
    return (
        F.when((kind == "person") & (F.size(words) > 2), F.array(entity("given", F.lower(words[1]), gender), surname))
        .when(kind == "person", F.array(surname))
        .when(kind.isin(DIGITS), F.array(entity(kind, F.regexp_replace(mention, "[^0-9+]", ""))))
        .otherwise(F.array(entity(kind, F.lower(mention)))))


def _byte(position: str) -> str:
    return f"int(conv(substr(draws, 2 * ({position} % 64) + 1, 2), 16, 10))"


# Each character becomes another of its class; a country code after a plus sign and punctuation stay.
_SAME_CLASS = f"""array_join(transform(sequence(1, length(value)), i -> case
    when i > 1 and substr(value, i - 1, 1) = '+' then substr(value, i, 1)
    when substr(value, i, 1) between '0' and '9' then string({_byte('i')} % 10)
    when substr(value, i, 1) rlike '[а-яё]' then substr('абвгдежзиклмнопрстуфхцчшэюя', {_byte('i')} % 27 + 1, 1)
    when substr(value, i, 1) rlike '[^ -@_]' then substr('abcdefghijklmnopqrstuvwxyz', {_byte('i')} % 26 + 1, 1)
    else substr(value, i, 1) end), '')"""
_HEX = "array_join(transform(sequence(1, length(value)), i -> substr(draws, i, 1)), '')"
_OCTETS = f"concat_ws('.', {_byte('0')} % 223 + 1, {_byte('1')}, {_byte('2')}, {_byte('3')})"


def _luhn(digits: str) -> str:
    """SQL for the check sum of a card number; it is a multiple of 10 in valid ones."""
    at = f"int(substr({digits}, -i, 1))"
    return (f"aggregate(sequence(1, length({digits})), 0, (s, i) -> "
            f"s + if(i % 2 = 1, {at}, {at} * 2 - if({at} > 4, 9, 0)))")


def draw_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add ``surrogate`` to ``(kind, value, gender)``, drawn from the key, the entity and the attempt's number."""
    drawn = entities.withColumn("draws", F.sha2(F.concat_ws("\n", F.lit(key), "kind", "value", F.lit(str(attempt))), 512))
    same = drawn.withColumn("same", F.expr(_SAME_CLASS))
    # The last digit makes the check sum as right or wrong as it was.
    card = F.expr(f"concat(left(same, length(same) - 1), "
                  f"pmod(int(right(same, 1)) + {_luhn('value')} - {_luhn('same')}, 10))")
    # Short addresses have few look-alikes, so they grow when they go on colliding.
    longer = F.expr(f"translate(left(draws, {max(0, attempt - 2)}), '0123456789', 'ghijklmnop')")

    script = F.when(F.col("value").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def name(script: str) -> Column:
        sounds = F.array(*map(F.lit, SYLLABLES[script]))
        drawn = F.transform(F.sequence(F.lit(1), F.lit(3 + attempt)), lambda i: F.get(
            sounds, F.conv(F.substr(F.col("draws"), i, F.lit(1)), 16, 10).cast("int")))
        ending = F.when(F.col("kind") == "surname", "")
        for (s, gender), letters in ENDINGS.items():
            ending = ending.when(F.col("gender") == gender, letters) if s == script else ending
        return F.concat(F.array_join(drawn, ""), ending)

    kind = F.col("kind")
    return same.withColumn("surrogate", (
        F.when(kind == "secret", F.expr(_HEX)).when(kind == "ip", F.expr(_OCTETS)).when(kind == "card", card)
        .when(kind.isin("given", "surname"), F.when(script == "cyrillic", name("cyrillic")).otherwise(name("latin")))
        .when(kind == "email", F.concat(longer, "same")).otherwise(F.col("same")))).drop("draws", "same")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate of its own for every entity: ``(kind, value, surrogate)`` for distinct ``(kind, value, gender)``.

    Of entities that draw the same surrogate the smallest value keeps it.  The
    others, and those that drew a real entity, draw again until none is left.
    """
    pending, table = entities, None
    real = entities.select("kind", F.col("value").alias("surrogate"))
    for attempt in count():
        drawn = draw_surrogates(pending, key, attempt).groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        drawn = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if table is not None:
            drawn = drawn.join(table, ["kind", "surrogate"], "left_anti")
        drawn = drawn.select("kind", "value", "surrogate")
        table = (drawn if table is None else table.union(drawn)).checkpoint()
        pending = pending.join(table, ["kind", "value"], "left_anti").checkpoint()
        if pending.isEmpty():
            return table


def replacements(mentions: DataFrame, key: str) -> DataFrame:
    """``(mention, replacement, names)`` for distinct ``mention`` strings.

    ``names`` has each name of a person and its surrogate, as written, in capitals and with one capital.
    """
    parts = mentions.select("mention", kind_of(F.col("mention")).alias("of")).select(
        "mention", "of", F.posexplode(entities_in(F.col("mention"), F.col("of"))).alias("part", "e")).select(
        "mention", "of", "part", "e.*").checkpoint()
    table = surrogate_table(parts.groupBy("kind", "value").agg(F.max("gender").alias("gender")).checkpoint(), key)
    found = parts.join(table, ["kind", "value"]).groupBy("mention", "of").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "surrogate"))), lambda p: p["surrogate"]), " ")
        .alias("new"))
    upper = (F.upper("mention") == F.col("mention")) & (F.lower("mention") != F.col("mention"))
    pairs = F.arrays_zip(F.slice(F.split("mention", " "), 2, 2).alias("name"), F.split("new", " ").alias("new"))

    def spelled(case) -> Column:
        return F.transform(pairs, lambda p: F.struct(case(p["name"]).alias("name"), case(p["new"]).alias("new")))

    written = F.transform(pairs, lambda p: F.struct(p["name"].alias("name"), F.when(
        F.upper(p["name"]) == p["name"], F.upper(p["new"])).otherwise(F.initcap(p["new"])).alias("new")))
    names = F.when(F.col("of") == "person", F.concat(written, spelled(F.upper), spelled(F.initcap))).otherwise(F.array().cast(
        "array<struct<name:string,new:string>>"))
    return found.select("mention", names.alias("names"), (
        F.when(F.col("of") == "person", F.concat_ws(" ", F.split("mention", " ")[0], written["new"]))
        .when(F.col("of").isin(DIGITS), weave(F.split("mention", "[0-9]", -1), F.regexp_extract_all("new", F.lit("[0-9]"), 0)))
        .when(upper, F.upper("new")).otherwise(F.col("new"))).alias("replacement"))


def replace_pii(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced; rows and all other columns stay as they are.

    The same entity has the same surrogate in all rows, and different entities
    have different ones.  A name that follows a title somewhere in a text is
    replaced in all of that text, before and after, where it is a whole word.  Null and empty texts, and texts without entities,
    come back unchanged.  ``key`` is a secret: with it surrogates are
    repeatable, without it they can't be traced back.
    """
    checkpoint_dir(docs.sparkSession)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    has_pii = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    hits = packed.where(has_pii).withColumn("found", F.regexp_extract_all("text", F.lit(ANY), 0)).checkpoint()
    hits = hits.withColumn("row", F.monotonically_increasing_id())

    mentions = hits.select("row", F.posexplode("found").alias("place", "mention"))
    new = mentions.join(replacements(mentions.select("mention").distinct(), key), "mention").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "replacement", "names"))).alias("all"))
    new = new.select("row", F.col("all.replacement").alias("new"), F.flatten("all.names").alias("names"))
    new = new.select("row", "new", F.col("names.name").alias("names"), F.col("names.new").alias("surrogates"))
    gaps = F.split("text", ANY, -1)
    gaps = F.when(F.size("names") > 0, F.transform(gaps, lambda gap: rename(gap, F.col("names"), F.col("surrogates")))).otherwise(gaps)
    replaced = hits.join(new, "row").select("doc", weave(gaps, F.col("new")).alias("text"))
    return packed.where(~has_pii).union(replaced).select(
        *[F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])


def documents_without_pii(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_pii(spark.read.parquet(f"{root}/documents.parquet"), key)
