"""Replacing personal data by surrogates of the same kind and format.

Surrogates are derived from a keyed digest of the original's normal form: digits
without their spacing, addresses in lower case, names with one title per gender.  So a
person or number is replaced alike in every document and spelling, and the surrogate
takes on the format of each mention.  A check over the whole corpus finds surrogates
that two originals would share, or that are originals themselves, and derives others
for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

EMAIL = r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
CARD = r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"
PHONE = (r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
         r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)")
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
WOMEN, MEN = "Mrs|Ms|Miss|Madam|Frau|г-жа|госпожа", "Mr|Mister|Sir|Herr|г-н|господин"
# Also O'Neil, McDonald and Smith-Jones.
NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)*"
NAME = rf"(?<!\w)(?:{WOMEN}|{MEN})\.? {NAME_WORD}(?: {NAME_WORD})?(?!\w)"
ENTITY = "|".join((EMAIL, ADDRESS, CARD, PHONE, SOCIAL, NAME))

# Given names by script and gender, and the sounds that surnames consist of.
GIVEN = {
    ("latin", "woman"): "Anna Clara Diana Elena Emma Ida Julia Laura Lena Maria Nina Nora Olivia Paula Rosa Sara".split(),
    ("latin", "man"): "Adam Anton Bruno Daniel David Emil Felix Hugo Ivan Jonas Leo Lukas Martin Oscar Paul Simon".split(),
    ("cyrillic", "woman"): "Алла Анна Вера Дарья Елена Ирина Лариса Мария Нина Ольга Раиса Софья".split(),
    ("cyrillic", "man"): "Антон Борис Виктор Глеб Денис Иван Илья Максим Олег Павел Роман Тимур".split(),
}
SOUNDS = {"latin": ("b d f g k l m n p r s t v z".split(), "a e i o u".split()),
          "cyrillic": ("б в г д з к л м н п р с т".split(), "а е и о у".split())}
SURNAME_SOUNDS = 4

KINDS = {"email": EMAIL, "address": ADDRESS, "name": NAME, "social": SOCIAL, "card": CARD, "phone": PHONE}


def _digest(key: str, *parts: Column) -> Column:
    """64 hex digits that only the key's holder can derive from the parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts).cast("binary"), 256)


def _number(digest: Column, place: int) -> Column:
    """One of four numbers below 2^60 in a digest."""
    return F.conv(F.substring(digest, 1 + 15 * place, 15), 16, 10).cast("long")


def _sounds(number: Column, script: str, count: int) -> Column:
    """A made-up word."""
    consonants, vowels = SOUNDS[script]
    sounds = F.array(*(F.lit(c + v) for c in consonants for v in vowels))
    size = len(consonants) * len(vowels)
    return F.concat(*(sounds[F.pmod(F.shiftright(number, 12 * i), F.lit(size)).cast("int")] for i in range(count)))


def _country_code(entity: Column) -> Column:
    return F.regexp_extract(entity, r"^\+\d{1,3}", 0)


def normal_form(entity: Column, kind: Column) -> Column:
    """What all spellings of one person, number or address have in common."""
    rest = F.regexp_replace(F.substring(entity, F.length(_country_code(entity)) + 1, F.length(entity)), "[^0-9]", "")
    name = F.regexp_replace(F.regexp_replace(entity, rf"^(?:{MEN})\.? ", "Mr "), rf"^(?:{WOMEN})\.? ", "Mrs ")
    return (F.when(kind == "email", F.lower(entity)).when(kind == "address", entity).when(kind == "name", name)
            .otherwise(F.concat_ws(" ", F.nullif(_country_code(entity), F.lit("")), rest)))


def in_format(surrogate: Column, entity: Column, kind: Column) -> Column:
    """A surrogate with the title, or the spacing of digits, of the mention it replaces."""
    code = F.length(_country_code(entity))
    digits = F.regexp_replace(F.substring(surrogate, code + 1, F.length(surrogate)), "[^0-9]", "")
    spaced = F.concat_ws("", F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]") & (i >= code), F.substring(
        digits, F.length(F.regexp_replace(F.substring(entity, code + 1, i - code + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)))
    titled = F.concat(F.regexp_extract(entity, "^[^ ]+", 0), F.regexp_extract(surrogate, " .*$", 0))
    return F.when(kind.isin("email", "address"), surrogate).when(kind == "name", titled).otherwise(spaced)


def _digits_replaced(entity: Column, digest: Column) -> Column:
    """Other digits in the same format; a country code stays."""
    stream = F.translate(digest, "abcdef", "072549")
    code = F.length(_country_code(entity))
    return F.concat_ws("", F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike("[0-9]") & (i >= code), F.substring(stream, i + 1, F.lit(1))).otherwise(c)))


def _check_sum(number: Column) -> Column:
    """The sum over a card number that is a multiple of 10 if the number is valid."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    parts = F.transform(digits, lambda c, i: F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(parts, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))


def _name(entity: Column, key: str, attempt: Column) -> Column:
    """The title, then names of its gender and of the same script.  The surname
    depends on the original surname alone; further attempts add a middle name."""
    parts = F.split(entity, " ")
    digest = _digest(key, entity)
    surname = _number(_digest(key, F.element_at(parts, -1)), 0)
    made = F.lit(None).cast("string")
    for script, letters in (("latin", "."), ("cyrillic", r"\p{IsCyrillic}")):
        for gender, titles in (("man", MEN), ("woman", WOMEN)):
            given = GIVEN[script, gender]
            first = F.array(*map(F.lit, given))[F.pmod(_number(digest, 0), F.lit(len(given))).cast("int")]
            middle = F.initcap(_sounds(_number(_digest(key, entity, attempt.cast("string")), 1), script, 4))
            full = F.concat_ws(" ", parts[0], F.when(F.size(parts) > 2, first), F.when(attempt > 0, middle),
                               F.initcap(_sounds(surname, script, SURNAME_SOUNDS)))
            made = F.when(entity.rlike(rf"^(?:{titles})\b") & entity.rlike(letters), full).otherwise(made)
    return made


def with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for each row of ``entity``, ``kind`` and ``attempt``."""
    entity, digest = F.col("entity"), F.col("digest")
    email = F.concat(_sounds(_number(digest, 0), "latin", 4), F.lit("."), F.pmod(_number(digest, 1), F.lit(10_000)),
                     F.lit("@example."), F.element_at(F.split(entity, r"\."), -1))
    address = F.concat_ws(".", *(F.pmod(_number(digest, i), F.lit(254)) + 1 for i in range(4)))
    drawn = entities.withColumn("digest", _digest(key, entity, F.col("attempt").cast("string"))).withColumn(
        "surrogate", F.when(F.col("kind") == "email", email).when(F.col("kind") == "address", address)
        .when(F.col("kind") == "name", _name(entity, key, F.col("attempt"))).otherwise(_digits_replaced(entity, digest)))
    last = F.right("surrogate", F.lit(1)).cast("int") + _check_sum(entity) - _check_sum(F.col("surrogate"))
    as_valid = F.concat(F.expr("left(surrogate, length(surrogate) - 1)"), F.pmod(last, F.lit(10)))
    return drawn.withColumn("surrogate", F.when(F.col("kind") == "card", as_valid).otherwise(F.col("surrogate"))).select(
        "entity", "kind", "attempt", "surrogate")


def choose_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for every ``mention``: different ones for different entities, and none
    that is an entity itself.

    Where several claim one surrogate, it goes to the earliest attempt, then to
    the lowest entity; the others try again.
    """
    kind = F.coalesce(*(F.when(F.col("mention").rlike(f"^(?:{pattern})$"), name) for name, pattern in KINDS.items()),
                      F.lit("phone"))
    mentions = stored(mentions.withColumn("kind", kind).withColumn("entity", normal_form(F.col("mention"), F.col("kind"))),
                      "mentions")
    entities = mentions.groupBy("entity").agg(F.min("kind").alias("kind"), F.lit(0).alias("attempt"))
    chosen = stored(with_surrogates(entities, key), "surrogates")
    while True:
        claim = F.struct("attempt", "entity")
        originals = chosen.select(F.col("entity").alias("surrogate"), F.struct(F.lit(-1).alias("attempt"), "entity").alias("claim"))
        owners = chosen.select("surrogate", claim.alias("claim")).union(originals).groupBy("surrogate").agg(
            F.min("claim").alias("owner"), F.count(F.lit(1)).alias("claims")).where("claims > 1")
        losing = stored(chosen.join(owners, "surrogate").where(F.col("owner") != claim).select(
            "entity", "kind", (F.col("attempt") + 1).alias("attempt")), "surrogate-clashes")
        if losing.isEmpty():
            return mentions.join(chosen.select("entity", "surrogate"), "entity").select(
                "mention", in_format(F.col("surrogate"), F.col("mention"), F.col("kind")).alias("surrogate"))
        chosen = stored(chosen.join(losing, "entity", "left_anti").select("entity", "kind", "attempt", "surrogate").union(
            with_surrogates(losing, key)), "surrogates")


def _may_hold_data(text: Column) -> Column:
    """A quick test that every text with personal data passes: all kinds but names
    have a digit or an at sign, and names follow a title."""
    hint = text.rlike("[0-9@]")
    for title in (WOMEN + "|" + MEN).split("|"):
        hint = hint | F.contains(text, F.lit(title))
    return hint


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with e-mail and network addresses, phone, card and social
    security numbers, and names after a title replaced in ``text``.

    ``key`` is a secret: who has it can test guesses of an original.  All columns
    and rows stay, also null and empty texts and repeated rows.  Only texts that
    contain personal data are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    private = _may_hold_data(text) & text.rlike(ENTITY)
    row = F.struct(F.coalesce("doc_id", F.lit(-1)), F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("row")
    found = stored(docs.where(private).select(row, F.explode(F.regexp_extract_all(
        text, F.lit(ENTITY), F.lit(0))).alias("mention")).distinct(), "personal-data")
    chosen = choose_surrogates(found.select("mention").distinct(), key)
    by_row = found.join(chosen, "mention").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", "surrogate"))).alias("surrogates"))
    # The document is one column here, so its columns may have any names.
    text = F.col("document.text")
    replaced = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), lambda x: F.col("surrogates")[x])
    rebuilt = F.concat_ws("", F.flatten(F.zip_with(F.split(text, ENTITY, -1), replaced,
                                                   lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    changed = docs.where(private).select(row, F.struct(*docs.columns).alias("document")).join(by_row, "row")
    return docs.where(~private).unionByName(changed.select(F.col("document").withField("text", rebuilt).alias("document")).select("document.*"))


def documents_without_personal_data(spark: SparkSession, source_dir: str, key: str = "corpus") -> DataFrame:
    """The corpus with personal data replaced."""
    return replace_personal_data(read_table(spark, source_dir, "documents"), key)
