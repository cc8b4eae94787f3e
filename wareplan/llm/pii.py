"""Replacing personal data by surrogates, from built-in functions only.

Patterns find secrets, e-mail addresses, network addresses, payment cards,
phone numbers and titled names. A surrogate has the form of what it replaces:
digits become digits and letters letters of the same case and script, a card
number keeps a valid check digit, a network address four numbers up to 255,
and a name is replaced by a name of the same gender and script.

Surrogates are drawn by a SHA-256 digest of a secret key and the entity, so
nobody without the key can test guesses. It doesn't matter how an entity is
written: of numbers only the digits count, and of addresses and names not the
case. First and last names have surrogates of their own, so "Mr Smith", "Mr.
John Smith" and an untitled "John Smith" in the same text stay one person. Who
is named in many documents has one surrogate in all of them, and distinct
people stay distinct: entities whose surrogates collide with each other or
with data that really occurs draw again until none do. Surrogates grow with
each further draw, so there are free ones however many entities a form has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload

#: Titles that tell a gender.
MALE, FEMALE = r"Mr|Herr|Monsieur|Señor|господин", r"Mrs|Ms|Miss|Frau|Madame|Señora|госпожа"
#: What counts as personal data, tried in this order at each place of a text; card numbers come after ``MARKED``.
MARKED = "|".join([
    r"AKIA[0-9A-Z]{16}(?![0-9A-Z])",
    r"(?<=[=\"])(?i:(?<=password=)|(?<=token=)|(?<=secret=)|(?<=key=)|(?<=(?:token|secret|key) = \"))[^\s\"',;]{8,}",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
])
UNMARKED = "|".join([
    r"(?<![\w])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\w])\+\d(?:[ .-]?\d){8,13}(?!\d)|(?<![\w.-])\d{3}-\d{2,3}-\d{4}(?![\w-])",
])
NAME = r"\p{Lu}(?:\p{L}++|['’]\p{L}{2,}+)(?:['’-]\p{L}{2,}+)*+"
TITLED_NAME = rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? {NAME}(?: {NAME})?"
#: Words that stand before a last name but are no first names.
NO_FIRST_NAMES = (f"{MALE}|{FEMALE}|Dr|Prof|Professor|Sir|Lady|Dear|The|And|But|Then|So|If|When|As|For|With|Der|Die|Und|"
                  "Aber|Dann|Wenn|Liebe|Lieber|Le|La|Les|Et|Mais|Cher|Chère|El|Los|Pero|Don|Doña|И|Но|А").split("|")
#: Numbers that may be cards: 13 to 19 digits in any groups, and the usual groups also beside other numbers.
LONG_NUMBER = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
USUAL_CARD = r"(?<!\d)(?=(\d{13,19}(?!\d)|\d{4}([ -])\d{4}\2\d{4}\2\d{4}(?!\d)|\d{4}([ -])\d{6}\3\d{4,5}(?!\d)))"
ENTITY = "|".join([MARKED, LONG_NUMBER, UNMARKED, TITLED_NAME])

#: Characters that are exchanged only within their own group.
GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
          "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]
#: First names and syllables of last names by gender and script.
NAMES = {("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Leo Max Noah Oscar Paul Simon Theo Victor",
         ("female", "latin"): "Anna Bella Clara Diana Emma Flora Hanna Ida Julia Laura Mia Nina Olga Paula Rosa Vera",
         ("male", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
         ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Жанна Зоя Инна Кира Лариса Мария Нина Ольга Полина Софья Юлия"}
SYLLABLES = {"latin": "bel cor dan fer gal hol kem lan mar nor per ros sel tan vel win",
             "cyrillic": "бел вол гор дан ер зим кар лан мор нов пет рос сел тан фед чер"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def any_of(words: Column, before: str, after: str) -> Column:
    """A pattern of the given words, longer ones before their beginnings; null if there are none."""
    return F.when(F.size(words) > 0, F.concat(
        F.lit(before + "(?:"), F.array_join(F.reverse(F.array_sort(words)), "|"), F.lit(")" + after)))


def cards(text: Column) -> Column:
    """The payment cards of a text: long numbers with a valid check digit."""
    numbers = F.concat(F.regexp_extract_all(text, F.lit(USUAL_CARD), F.lit(1)),
                       F.regexp_extract_all(text, F.lit(LONG_NUMBER), F.lit(0)))
    valid = F.filter(numbers, lambda number: F.call_function("luhn_check", F.regexp_replace(number, "[ -]", "")))
    return F.when(text.rlike(LONG_NUMBER), F.array_distinct(valid)).otherwise(F.array().cast("array<string>"))


def names(text: Column) -> Column:
    """``word, entity`` for the first and last names of people whom a text names with a title at least once."""
    def person(titled: Column) -> Column:
        return F.struct(F.when(titled.rlike(rf"^(?:{FEMALE})\.? "), "female").otherwise("male").alias("gender"),
                        F.split(F.regexp_replace(titled, rf"^(?:{FEMALE}|{MALE})\.? ", ""), " ").alias("words"))

    def with_untitled(people: Column) -> Column:
        last = lambda person: F.element_at(person["words"], -1)
        pattern = any_of(F.array_distinct(F.transform(people, last)), rf"(?<!\p{{L}}){NAME} ", r"(?!\p{L})")
        pairs = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda pair: F.split(pair, " "))
        named = F.filter(pairs, lambda pair: ~pair[0].isin(NO_FIRST_NAMES) & ~F.contains(
            text, F.concat(F.lit(" "), F.lower(pair[0]), F.lit(" "))))
        return F.when(F.size(people) > 0, F.concat(people, F.transform(named, lambda pair: F.struct(
            F.get(F.filter(people, lambda person: last(person) == pair[1]), F.lit(0))["gender"].alias("gender"),
            pair.alias("words"))))).otherwise(people)

    def entries(people: Column) -> Column:
        entry = lambda kind, word: F.struct(word.alias("word"), F.concat(kind, F.lit(":"), F.lower(word)).alias("entity"))
        first = F.transform(F.filter(people, lambda p: F.size(p["words"]) > 1), lambda p: entry(p["gender"], p["words"][0]))
        last = F.transform(people, lambda p: entry(F.lit("last"), F.element_at(p["words"], -1)))
        return once(F.array_distinct(F.concat(first, last)), lambda found: F.concat(found, F.transform(
            found, lambda n: F.struct(F.upper(n["word"]).alias("word"), n["entity"].alias("entity")))))

    titled = F.transform(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0)), person)
    return once(titled, lambda people: once(with_untitled(people), entries))


def entity_of(mention: Column, known_names: Column) -> Column:
    """What a mention stands for, as ``kind:value``, the same for every way to write it."""
    digits = F.regexp_replace(mention, r"[^\d+]", "")
    name = F.get(F.filter(known_names, lambda n: n["word"] == mention), F.lit(0))["entity"]
    card = mention.rlike(rf"^{LONG_NUMBER}$") & F.call_function("luhn_check", digits)
    return (F.when(mention.rlike(r"^[^@]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$"), F.concat(F.lit("address:"), F.lower(mention)))
            .when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), F.concat(F.lit("host:"), mention))
            .when(card, F.concat(F.lit("card:"), digits))
            .when(mention.rlike(r"^[+(]?\d[\d() .-]*$"), F.concat(F.lit("phone:"), digits))
            .otherwise(F.coalesce(name, F.concat(F.lit("secret:"), mention))))


def written_like(mention: Column, entity: Column, new: Column) -> Column:
    """A surrogate with the separators of a number, or the capitals of a name, that it replaces."""
    digits = F.regexp_extract_all(new, F.lit(r"\d"), F.lit(0))
    number = F.array_join(F.flatten(F.zip_with(F.split(mention, r"\d", -1), digits, lambda a, b: F.array(
        F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))), "")
    return (F.when(entity.rlike("^(card|phone):"), number)
            .when(is_name(entity) & (mention == F.upper(mention)), F.upper(new)).otherwise(new))


def is_name(entity: Column) -> Column:
    return entity.rlike("^(male|female|last):")


def value_of(entity: Column) -> Column:
    return F.regexp_replace(entity, "^[a-z]+:", "")


def surrogate(entity: Column, draw: Column, seed: Column) -> Column:
    """The surrogate of an entity in its ``draw``-th draw; ``seed`` is a keyed digest of the two."""
    kind, value = F.substring_index(entity, ":", 1), value_of(entity)
    number = lambda i, n: F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, (int, str)) else i), F.lit(n))
    pick = lambda words, i: F.get(F.split(F.lit(words), " "), number(i, 16).cast("int"))

    def exchanged(char: Column, i: Column) -> Column:
        draws = [F.when(F.position(char, F.lit(group)) > 0, F.substring(
            F.lit(group), (number(i, len(group)) + 1).cast("int"), F.lit(1))) for group in GROUPS]
        return F.coalesce(*draws, F.when(char.rlike(r"[^\p{ASCII}]"), F.substring(
            F.lit(GROUPS[1]), (number(i, 26) + 1).cast("int"), F.lit(1))), char)

    scramble = lambda part, kept=0: F.array_join(F.transform(
        F.split(part, ""), lambda c, i: F.when(i < kept, c).otherwise(exchanged(c, i))), "")
    grown = F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda d: F.when(d > 0, number(-d, 10).cast("string"))), "")
    hexadecimal = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.lower(F.hex(number(i, 16)))), "")
    name = F.lit(None).cast("string")
    each_draw = lambda words, between: F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda d: pick(words, d)), between)
    for (gender, script), first in NAMES.items():
        last = F.initcap(F.concat(pick(SYLLABLES[script], "a"), pick(SYLLABLES[script], "b"), each_draw(SYLLABLES[script], "")))
        fits = value.rlike(r"\p{IsCyrillic}+$") == F.lit(script == "cyrillic")
        name = F.when(fits & (kind == gender), each_draw(first, "-")).when(fits & (kind == "last"), last).otherwise(name)
    octets = F.concat_ws(".", *[(number(i, 254) + 1).cast("string") for i in range(4)])
    long_address = F.concat_ws(":", *[F.lower(F.hex(number(i, 65_536))) for i in range(8)])
    return (F.when(kind == "address", F.concat(scramble(F.substring_index(value, "@", 1)), grown, F.lit("@"),
                                               F.substring_index(value, "@", -1)))
            .when(kind == "host", F.when(draw < 9, octets).otherwise(long_address))
            .when(kind == "card", with_check_digit(F.concat(scramble(value, 1), grown)))
            .when(value.startswith("AKIA"), F.concat(scramble(value, 4), grown))
            .when((kind == "secret") & value.rlike("^[0-9a-f]{8,}$"), F.concat(hexadecimal, grown))
            .when((kind == "secret") & value.rlike("^[0-9A-F]{8,}$"), F.concat(F.upper(hexadecimal), grown))
            .when(value.startswith("+"), F.concat(scramble(value, 2), grown))
            .when(name.isNotNull(), name).otherwise(F.concat(scramble(value), grown)))


def with_check_digit(card: Column) -> Column:
    """A card number whose last digit is made to satisfy the Luhn rule."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(card, r"\D", "")), ""), lambda d: d.cast("int"))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d * 2 - F.when(
        d > 4, 9).otherwise(0)).otherwise(d)), F.lit(0), lambda a, d: a + d)
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for every distinct entity, no surrogate twice and none that is an entity itself."""
    spark = found.sparkSession
    store = lambda df: write_and_reload(spark, df, work_path(spark, "surrogates", unique=True))
    known = store(found.select("entity").distinct())
    settled, waiting, draw = None, known, 0
    while True:
        seeded = waiting.withColumn("seed", F.sha2(F.concat_ws("\n", F.lit(key), F.lit(draw), "entity"), 256))
        drawn = store(seeded.select("entity", surrogate(F.col("entity"), F.lit(draw), F.col("seed")).alias("surrogate")))
        taken = known.select(F.lower(value_of(F.col("entity"))).alias("form"))
        if settled is not None:
            taken = taken.union(settled.select(F.lower("surrogate").alias("form")))
        first = (drawn.groupBy(F.lower("surrogate").alias("form")).agg(F.min_by("surrogate", "entity").alias("surrogate"),
                                                                       F.min("entity").alias("entity"))
                 .join(taken, "form", "left_anti"))
        won = store(first.select("entity", "surrogate"))
        settled = won if settled is None else settled.union(won)
        waiting, draw = store(drawn.select("entity").join(won, "entity", "left_anti")), draw + 1
        if waiting.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of column ``text`` replaced, and ``n_replaced int`` added.

    All columns and rows are kept, repeated ones too; null and empty texts
    stay as they are with 0 replaced. Documents without personal data are
    passed on without a shuffle; only the others' entities are joined with
    their surrogates. Whoever knows ``key`` can test guesses, so it must be a
    secret; with the same key, surrogates are the same from run to run.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != "n_replaced"]
    with_data = F.col(text).rlike(ENTITY)
    def parts(known_names: Column) -> Column:
        pattern = F.concat_ws("|", F.lit(MARKED), once(cards(F.col(text)), lambda c: any_of(c, r"(?<!\d)", r"(?!\d)")),
                              F.lit(UNMARKED), any_of(known_names["word"], r"(?<!\p{L})", r"(?!\p{L})"))
        return once(once(pattern, lambda p: F.struct(
            F.split(F.col(text), p, -1).alias("between"),
            F.transform(F.regexp_extract_all(F.col(text), p, F.lit(0)), lambda m: F.struct(
                m.alias("mention"), entity_of(m, known_names).alias("entity"))).alias("mentions"))), counted)

    def counted(found: Column) -> Column:
        """First and last name side by side count as one."""
        between, mentions = found["between"], found["mentions"]
        starts = F.filter(mentions, lambda m, i: ~F.coalesce((i > 0) & (F.get(between, i) == " ") & is_name(
            m["entity"]) & is_name(F.get(mentions, i - 1)["entity"]), F.lit(False)))
        return F.struct(between.alias("between"), mentions.alias("mentions"), F.size(starts).alias("n"))

    rows = (docs.where(with_data).withColumn("parts", once(names(F.col(text)), parts))
            .select(F.struct(*[F.col("parts.between").alias(c) if c == text else F.col(c) for c in kept]).alias("doc"),
                    "parts.mentions", "parts.n", F.monotonically_increasing_id().alias("row")))
    rows = write_and_reload(spark, rows, work_path(spark, "personal-data", unique=True))
    found = rows.select("row", F.posexplode("mentions.entity").alias("pos", "entity"))
    new = (found.join(distinct_surrogates(found, key), "entity").groupBy("row")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "surrogate"))), lambda x: x["surrogate"])
                .alias("new")))
    written = F.zip_with("mentions", F.coalesce("new", F.array().cast("array<string>")),  # none: long numbers that are no cards
                         lambda m, b: written_like(m["mention"], m["entity"], b))
    changed = F.array_join(F.flatten(F.zip_with(
        F.col(f"doc.`{text}`"), written, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = rows.join(new, "row", "left").select(
        *[changed.alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in kept], F.col("n").alias("n_replaced"))
    untouched = docs.where(~F.coalesce(with_data, F.lit(False))).select(*kept, F.lit(0).alias("n_replaced"))
    return untouched.union(replaced)
