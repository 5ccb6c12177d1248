"""Personal data replaced by surrogates of the same kind.

E-mail addresses, telephone and card numbers, IP addresses, secrets and names after a title get
keyed replacements: digits stay digits, letters stay letters of their script and case, and given
names keep the gender of their title. Names are replaced word by word, also where a text repeats
one without the title, so `Mrs. Miller`, `Mrs. Clara Miller` and `Clara` still belong together.

One table holds each distinct value once, so a value has the same surrogate wherever it occurs;
surrogates that collide with each other or with a real value are drawn again until all are
distinct. Only the values found are shuffled, never texts without any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.common import checkpointed, table, text_of

#: A word of a name, such as Clara, O'Neil or Jean-Paul.
NAME = r"\p{Lu}(?=\p{L}|['’-]\p{Lu})\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+"
#: Up to three such words, initials before them.
NAMES = rf"(?:\p{{Lu}}\. ?){{0,2}}{NAME}(?: {NAME}){{0,2}}"
#: What counts as personal, by kind; earlier kinds win where two could begin.
KINDS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=[=\"'])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{12,}\b|\b(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{24,}\b",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\d{3}(?<![\w.+-]\d{3})[.-]\d{3}[.-]\d{4}(?![\w-])",
    "woman": r"(?=\p{Lu})(?<=(?<!\p{L})(?:Mrs\.|Mrs|Ms\.|Ms|Mme|Frau|Sra\.|г-жа) )" + NAMES,
    "man": r"(?=\p{Lu})(?<=(?<!\p{L})(?:Mr\.|Mr|Herr|Sr\.|г-н) )" + NAMES,
}
PATTERN = "|".join(KINDS.values())
#: For texts that name somebody: every word that could be part of a name, beside the other kinds.
WORDS = "|".join([*(KINDS[kind] for kind in KINDS if kind not in ("woman", "man")), rf"(?<!\p{{L}}){NAME}"])
#: Letters that replace letters of each script, and endings that given names of each gender take.
SCRIPTS = {
    "Cyrillic": {"letters": "абвгдежзиклмнопрстуф", "woman": "а", "man": "н"},
    "Greek": {"letters": "αβγδεζηθικλμνξοπρστυ", "woman": "α", "man": "ς"},
    "Latin": {"letters": "abcdefghiklmnoprstuv", "woman": "a", "man": "o"},
}


def _kind(value: Column) -> Column:
    """Kind of a value that is not a name."""
    found = F.lit("phone")
    for kind in ("card", "address", "email"):
        found = F.when(value.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(found)
    return F.when(value.rlike("^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{12,})$") & value.rlike("[a-fA-Z]"), "secret").otherwise(found)


def _is_name(value: Column) -> Column:
    return value.rlike(f"^{NAMES}$") & ~value.rlike("^AKIA[0-9A-Z]{16}$")


def _by_script(text: Column, what: str, pick=F.lit) -> Column:
    """`pick` of what the script of `text` has for `what`; other scripts count as Latin."""
    latin = pick(SCRIPTS["Latin"][what])
    return reduce(lambda rest, script: F.when(text.rlike(rf"\p{{Is{script}}}"), pick(SCRIPTS[script][what])).otherwise(rest), ("Greek", "Cyrillic"), latin)


def _surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """A keyed replacement with the value's format."""
    seed = F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), kind, value)
    draw = lambda at, n: F.pmod(F.xxhash64(F.sha2(seed, 256), at), F.lit(n)).cast("int")
    letter = lambda letters, at: F.substring(F.lit(letters), draw(at, len(letters)) + 1, F.lit(1))

    def character(c: Column, at: Column) -> Column:
        hexadecimal = (kind == "secret") & value.rlike("^[0-9a-f]+$")
        lower = F.when(hexadecimal, letter("abcdef", at)).otherwise(_by_script(c, "letters", lambda letters: letter(letters, at)))
        return F.when(c.rlike("[0-9]"), draw(at, 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(lower)).when(c.rlike(r"\p{L}"), lower).otherwise(c)

    characters = lambda text: F.array_join(F.transform(F.split(text, ""), character), "")
    # What says the kind of a value stays: the last part of a domain, a country's code, a key's prefix.
    head = F.regexp_extract(value, r"^(?:\+\d{1,3}|AKIA)", 0)
    tail = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    middle = F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))
    # There are few short names, so they grow when no free one is found.
    person = kind.isin("woman", "man", "family")
    middle = F.when(person, F.concat(middle, F.repeat(F.lower(F.right(value, F.lit(1))), F.lit(attempt // 3)))).otherwise(middle)
    plain = F.concat(head, characters(middle), tail)
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, at: (draw(at, 254) + 1).cast("string")), ".")
    ending = F.when(kind == "woman", _by_script(value, "woman")).otherwise(_by_script(value, "man"))
    given = F.concat(F.substring(plain, F.lit(1), F.length(plain) - 1), ending)
    return F.when(kind == "address", octets).when(kind.isin("woman", "man"), given).otherwise(plain)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct value: value, kind, surrogate."""
    values = checkpointed(values.groupBy("value").agg(F.min("kind").alias("kind")))
    done, left, attempt = None, values, 0
    while True:
        drawn = left.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), key, attempt)).withColumn("new", F.lit(True))
        every = drawn if done is None else drawn.unionByName(done.withColumn("new", F.lit(False)))
        # The first of those that share a surrogate keeps it, unless it is some real value.
        first = every.groupBy("surrogate").agg(F.min(F.struct("new", "value")).alias("first"))
        taken = values.select(F.col("value").alias("surrogate"))
        first = first.join(taken, "surrogate", "left_anti").select(F.col("first.value").alias("value"), F.lit(True).alias("fits"))
        every = checkpointed(every.drop("new").join(first, "value", "left"))
        done, left = every.where("fits").drop("fits"), every.where("fits is null").drop("fits", "surrogate")
        attempt += 1
        if left.isEmpty():
            return done
        if attempt > 50:
            raise ValueError("more distinct values of one format than surrogates for them")


def _name_words(texts: DataFrame) -> DataFrame:
    """Words of the names that stand after a title: text_hash, value, role.

    A role is a struct of rank and kind: given names come before family names, and those before
    words that stand alone after a title, which take its gender.
    """
    found = None
    for kind in ("woman", "man"):
        names = texts.select("text_hash", F.explode(F.regexp_extract_all("text", F.lit(KINDS[kind]), F.lit(0))).alias("name"))
        names = names.withColumn("words", F.regexp_extract_all("name", F.lit(NAME), F.lit(0)))
        words = names.select("text_hash", F.size("words").alias("n"), F.posexplode("words").alias("at", "value"))
        role = lambda rank, kind: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        of = F.when(F.col("n") == 1, role(3, kind)).when(F.col("at") == 0, role(1, kind)).otherwise(role(2, "family"))
        words = words.select("text_hash", "value", of.alias("role"))
        found = words if found is None else found.union(words)
    return found.groupBy("text_hash", "value").agg(F.min("role").alias("role"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text` and their number in n_replaced (each word of a name counts).

    The same `key` gives the same surrogates for the same values. A word that a text names after
    a title is replaced in all of that text, so after `Mrs. May` the month changes too. A null
    text stays null; repeated rows are replaced alike; other columns pass through (an own
    n_replaced is lost).
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_of(docs).alias("text"))
    found = rows.withColumn("values", F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).withColumn("text_hash", F.xxhash64("text"))
    some = found.where(F.size("values") > 0).select("text", "text_hash", "values").dropDuplicates(["text_hash"])
    some = some.withColumn("named", F.exists("values", _is_name))
    some = checkpointed(
        some.withColumn("parts", F.when(F.col("named"), F.split("text", WORDS, -1)).otherwise(F.split("text", PATTERN, -1)))
        .withColumn("values", F.when(F.col("named"), F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).otherwise(F.col("values")))
    )
    names = checkpointed(_name_words(some.where("named")))
    each = some.select("text_hash", F.posexplode("values").alias("at", "value"))
    words, others = each.where(_is_name(F.col("value"))), each.where(~_is_name(F.col("value")))
    kinds = names.groupBy("value").agg(F.min("role").alias("role")).select("value", "role.kind")
    surrogates = surrogate_table(others.select("value", _kind(F.col("value")).alias("kind")).union(kinds), key).select("value", "surrogate")
    personal = others.union(words.join(names, ["text_hash", "value"], "left_semi").select(*each.columns)).join(surrogates, "value")
    ordinary = words.join(names, ["text_hash", "value"], "left_anti")
    new = personal.select("text_hash", "at", "surrogate", F.lit(1).alias("hit")).union(ordinary.select("text_hash", "at", "value", F.lit(0)))
    replaced = new.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"), F.sum("hit").cast("int").alias("n_replaced"))
    pieces = F.zip_with("parts", "new", lambda part, new: F.concat(part, F.coalesce(new["surrogate"], F.lit(""))))
    texts = some.join(replaced, "text_hash").select("text_hash", F.array_join(pieces, "").alias("new_text"), "n_replaced")
    hit = found.where(F.size("values") > 0).select("row", "text_hash").join(texts, "text_hash")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    clean = found.where(F.size("values") == 0)
    return clean.select(*kept, F.col("row.text").alias("text"), F.lit(0).alias("n_replaced")).union(
        hit.select(*kept, F.col("new_text").alias("text"), "n_replaced")
    )


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` with surrogates for personal data: doc_id, text, n_replaced.

    The key comes from the setting `spark.cinerank.surrogate.key`.
    """
    key = spark.conf.get("spark.cinerank.surrogate.key", "cinerank")
    return replace_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), key)
