"""Replacing personal data by consistent surrogates, with SQL functions alone.

Mentions of e-mail addresses, phone numbers, IPv4 addresses, payment cards,
bank accounts (IBAN) and person names are found in each text. A name starts
with a title or a common given name; the surnames found so are also replaced
where they stand alone, given names alone are not. Phone numbers have an
international prefix or an area code. A mention
consists of parts, such as the mailbox and the domain of an address. Every part
gets a surrogate drawn from a keyed digest: of the same kind and format, for
names also of the same script and gender, with valid check digits where the real
value has them. Surrogates are checked against each
other and against all real values, and drawn again where they clash, so
different people stay different. Short phone numbers can leave too few free ones
for that; they are permuted among all numbers of their format. One
person keeps one surrogate in all texts and spellings, with any title or none.

Null and empty texts, and texts without personal data, stay as they are. Rows
may repeat; a result row keeps all columns of its input row, but for an earlier
``n_mentions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, stage

_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|господин|г-н", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа|г-жа"
EMAIL = r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IPV4 = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])"
PHONE = _START + r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\((?:0|\d{2,4})\)[ .-]?)(?:\d[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}" + _END
IBAN = _START + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END
CARD = _START + r"\d(?:[ -]?\d){12,18}" + _END
#: National numbers: three groups such as 3-3-4 digits, or a leading zero and 9 to 12 digits that are no date.
LOCAL_PHONE = r"(?=\d)(?<!\d[./-])" + _START + (
    r"(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|(?!\d\d[ ./-]\d\d?[ ./-]\d{4}(?!\d))0\d(?:[ ./-]?\d){7,10}(?<=\d\d))"
) + _END
TITLE = rf"(?:{MALE}|{FEMALE}|Dr)\.? "
#: Common given names, by which people without a title are found.
FEMALE_NAMES = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Emily Emma Olivia Sophia Alice Laura Julia Anna "
    "Maria María Carmen Lucía Ana Isabel Marie Claire Camille Sophie Nathalie Sabine Petra Ursula Monika Katharina Fatima Aisha Priya Yuki "
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия"
)
MALE_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Paul Steven Andrew George Peter Henry Jack "
    "Juan Carlos José Luis Miguel Pedro Pierre Michel Jacques François Hans Klaus Jürgen Wolfgang Stefan Mohammed Ahmed Omar Raj Hiroshi "
    "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Владимир Николай Павел"
)
# The capital is looked for first, as few words have one.
GIVEN = r"(?=\p{Lu})(?:" + "|".join([*FEMALE_NAMES.split(), *MALE_NAMES.split()]) + ")"
#: Initials, or a word with a capital: also O'Brien, McDonald, Smith-Jones, al-Rashid. No mailbox of an address.
_NAME = r"(?![\p{L}\p{N}._+-]*+@)(?:(?:\p{Lu}\.-?)++|(?:\p{Ll}{1,3}['’-])?\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+|-[\p{L}\p{M}]++)*+)"
_PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|los|y|zu|ter|ten|bin|ibn|al|el) )*+"
PERSON = _START + f"(?:{TITLE}{_PARTICLES}{_NAME}(?: {_PARTICLES}{_NAME})*+|{GIVEN}(?: {_PARTICLES}{_NAME})++)"
MENTION = "|".join([EMAIL, IPV4, PHONE, IBAN, CARD, LOCAL_PHONE, PERSON])

#: One syllable for each hexadecimal digit of a digest.
LATIN = "la ri no ve ta mi so ke da lo ne vi ro sa te mo"
CYRILLIC = "ла ри но ве та ми со ке да ло не ви ро са те мо"


def _kind(mention: Column) -> Column:
    whole = lambda pattern: mention.rlike(f"^(?:{pattern})$")
    return (
        F.when(mention.contains("@"), "email").when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(mention.rlike(r"^[+(]"), "phone")
        .when(mention.rlike(r"^\d(\D?\d){0,11}$"), "phone")
        .when(whole(r"[A-Z]{2}\d{2}[A-Z0-9 ]+"), "iban").when(mention.rlike(r"^\d"), "card").otherwise("person")
    )


def _parts(kind: Column, mention: Column, gender: Column) -> Column:
    """What surrogates are drawn for: ``(kind, value)``, equal for all spellings of the same thing."""
    part = lambda kind, value: F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"), value.alias("value"))
    low, digits = F.lower(mention), F.regexp_replace(mention, r"\D", "")
    names = _names(mention)
    script = F.when(mention.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    surname = part(F.concat(F.lit("surname_"), script), F.lower(F.element_at(names, -1)))
    given_kind = F.concat(F.lit("given_"), gender, F.lit("_"), script)
    given = F.transform(F.slice(names, 1, F.size(names) - 1), lambda name: part(given_kind, F.lower(name)))
    return (
        F.when(kind == "email", F.array(part("mailbox", low), part("domain", F.substring_index(low, "@", -1))))
        .when(kind == "person", F.concat(given, F.array(surname)))
        .when(kind == "iban", F.array(part("iban", F.replace(mention, F.lit(" "), F.lit("")))))
        .when(kind == "ip", F.array(part("ip", mention)))
        .otherwise(F.array(part(kind, digits)))
    )


def _names(person: Column) -> Column:
    """The words of a person's name without the title, the surname last."""
    return F.split(F.regexp_replace(person, f"^{TITLE}", ""), " ")


def _pattern(mentions: Column) -> Column:
    """What to look for in a text with these mentions: also its people's surnames alone."""
    people = F.filter(mentions, lambda m: m.rlike(f"^(?:{TITLE}|{GIVEN} )"))
    surnames = F.filter(F.transform(people, lambda m: F.element_at(_names(m), -1)), lambda name: name.rlike(r"^[\p{L}\p{M}'’-]{2,}$"))
    # In falling order, so that a longer surname comes before one that it begins with.
    alone = F.concat(F.lit(f"|{_START}(?:"), F.array_join(F.sort_array(F.array_distinct(surnames), asc=False), "|"), F.lit(f"){_END}"))
    return F.concat(F.lit(MENTION), F.when(F.size(surnames) > 0, alone).otherwise(""))


def _titled_gender(mention: Column) -> Column:
    return F.when(mention.rlike(f"^(?:{FEMALE})[. ]"), "female").when(mention.rlike(f"^(?:{MALE})[. ]"), "male")


def _with_gender(kinds: DataFrame) -> DataFrame:
    """Adds ``gender``: by the title, else by a title that the same name has elsewhere, else by the given name."""
    names = _names(F.col("mention"))
    named = kinds.withColumn("name", F.when(F.col("is") == "person", F.lower(F.array_join(names, " ")))).withColumn("title", _titled_gender(F.col("mention")))
    known = named.where("name IS NOT NULL AND title IS NOT NULL").groupBy("name").agg(F.min("title").alias("elsewhere"))
    listed = lambda given: (F.size(names) > 1) & F.array_contains(F.split(F.lit(given), " "), names[0])
    by_name = F.when(listed(FEMALE_NAMES), "female").when(listed(MALE_NAMES), "male").otherwise("any")
    return named.join(known, "name", "left").select("mention", "is", F.coalesce("title", "elsewhere", by_name).alias("gender"))


def _shaped(value: Column, digest: Column) -> Column:
    """``value`` with digits for digits and letters for letters."""

    def char(i: Column) -> Column:
        c, drawn = F.substr(value, i, F.lit(1)), F.substr(digest, F.pmod(i - 1, F.lit(64)) + 1, F.lit(1))
        letter = F.translate(drawn, "0123456789abcdef", "bcdfghklmnprstvz")
        return (
            F.when(c.rlike("[0-9]"), F.translate(drawn, "abcdef", "274951")).when(c.rlike(r"\p{Lu}"), F.upper(letter))
            .when(c.rlike(r"\p{L}"), letter).otherwise(c)
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), char), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a number, modulo 10: 0 for valid card numbers."""

    def weighed(total: Column, i: Column) -> Column:
        twice = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (2 - i % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weighed) % 10


def _remainder(account: Column) -> Column:
    """An account number modulo 97, with its first four characters last: 1 for valid ones."""

    def appended(total: Column, char: Column) -> Column:
        value = F.ascii(char) - F.when(char >= "A", 55).otherwise(48)
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    moved = F.concat(F.substr(account, F.lit(5), F.length(account)), F.substr(account, F.lit(1), F.lit(4)))
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), appended)


def _permuted(number: Column, key: str) -> Column:
    """Another number with the same length and first digit: a different one for each number, and never itself.

    The other digits, in two halves, go through four keyed rounds that can be
    undone, one step on, and back through the same rounds.
    """
    n = F.length(number) - 1
    sizes = F.floor(n / 2).cast("int"), n - F.floor(n / 2).cast("int")
    least, most = (F.rpad(F.lit("1"), size + 1, F.lit("0")).cast("bigint") for size in sizes)

    def turn(halves: Column, step: Column) -> Column:
        at = F.least(step, 8 - step)
        first = at % 2 == 0
        own, other = F.when(first, halves["a"]).otherwise(halves["b"]), F.when(first, halves["b"]).otherwise(halves["a"])
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.substr(number, F.lit(1), F.lit(1)), n.cast("string"), at.cast("string"), other.cast("string")), 256)
        move = F.conv(F.substr(digest, F.lit(1), F.lit(13)), 16, 10).cast("bigint")
        moved = F.pmod(own + F.when(step == 4, F.lit(1)).when(step < 4, move).otherwise(-move), F.when(first, least).otherwise(most))
        return F.struct(F.when(first, moved).otherwise(halves["a"]).alias("a"), F.when(first, halves["b"]).otherwise(moved).alias("b"))

    halves = F.struct(F.substr(number, F.lit(2), sizes[0]).cast("bigint").alias("a"), F.substr(number, sizes[0] + 2, sizes[1]).cast("bigint").alias("b"))
    padded = lambda half, size: F.lpad(half.cast("string"), size, F.lit("0"))
    whole = lambda x: F.concat(F.substr(number, F.lit(1), F.lit(1)), padded(x["a"], sizes[0]), padded(x["b"], sizes[1]))
    return F.aggregate(F.sequence(F.lit(0), F.lit(8)), halves, turn, whole)


def _drawn(key: str) -> Column:
    """The surrogate of ``(kind, value)`` at the given ``attempt``."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.col("attempt").cast("string")), 256)
    more = F.when(F.col("attempt") > 3, F.translate(F.substr(digest, F.lit(9), F.col("attempt")), "0123456789", "ghijklmnop")).otherwise("")
    byte = lambda i: F.conv(F.substr(digest, F.lit(2 * i + 1), F.lit(2)), 16, 10).cast("int")
    ip = F.concat_ws(".", (byte(0) % 222 + 1).cast("string"), *(byte(i).cast("string") for i in (1, 2, 3)))
    first = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(_shaped(value, digest), F.lit(2), F.length(value)))
    body = F.substr(first, F.lit(1), F.length(value) - 1)
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    card = F.when(_luhn(value) == 0, F.concat(body, check.cast("string"))).otherwise(first)
    shaped = F.concat(F.substr(value, F.lit(1), F.lit(2)), F.substr(_shaped(value, digest), F.lit(3), F.length(value)))
    unchecked = F.concat(F.substr(value, F.lit(1), F.lit(2)), F.lit("00"), F.substr(shaped, F.lit(5), F.length(value)))
    checked = F.concat(F.substr(value, F.lit(1), F.lit(2)), F.lpad((98 - _remainder(unchecked)).cast("string"), 2, "0"), F.substr(shaped, F.lit(5), F.length(value)))
    syllables = F.when(kind.endswith("cyrillic"), F.lit(CYRILLIC)).otherwise(F.lit(LATIN))
    syllable = lambda i: F.element_at(F.split(syllables, " "), F.conv(F.substr(digest, i, F.lit(1)), 16, 10).cast("int") + 1)
    name = F.array_join(F.transform(F.sequence(F.lit(1), F.col("attempt") + 3), syllable), "")
    return (
        F.when(kind == "mailbox", F.concat(_shaped(F.substring_index(value, "@", 1), digest), more))
        .when(kind == "domain", F.concat(_shaped(F.regexp_replace(value, r"\.[^.]*$", ""), digest), more, F.lit(".example")))  # a reserved ending
        .when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", first)
        .when(kind == "iban", F.when(_remainder(value) == 1, checked).otherwise(shaped))
        .otherwise(name)
    )


def _spread(df: DataFrame) -> DataFrame:
    """``df`` over all shuffle partitions: its rows are few bytes, but much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct parts: no surrogate is given twice.

    None is a real value of its kind either, but for phone numbers whose format
    (length and first digit) has more than a sixteenth of its numbers in use.
    """
    number = [F.when(F.col("kind") == "phone", F.length("value")).alias("digits"), F.substr("value", F.lit(1), F.lit(1)).alias("first")]
    parts = stage(_spread(parts).select("*", *number), "parts")
    crowded = parts.where("digits IS NOT NULL").groupBy("digits", "first").count().where("16 * count > power(10, digits - 1)").drop("count")
    crowded = stage(crowded, "crowded-formats")
    permuted = parts.join(crowded, ["digits", "first"], "left_semi").select("kind", "value", _permuted(F.col("value"), key).alias("surrogate"))
    return _free_surrogates(parts.join(crowded, ["digits", "first"], "left_anti").select("kind", "value"), key).union(permuted)


def _free_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """Surrogates that are neither given twice nor real, drawn until none clashes."""
    real = parts.select("kind", F.when(F.col("kind") == "mailbox", F.substring_index("value", "@", 1)).otherwise(F.col("value")).alias("surrogate")).distinct()
    drawn = stage(parts.withColumn("attempt", F.lit(0)).withColumn("surrogate", _drawn(key)), "surrogates")
    while True:
        # The smallest value keeps a surrogate that several have drawn.
        shared = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("holder"), F.count("*").alias("n")).where("n > 1")
        taken = drawn.join(real, ["kind", "surrogate"], "left_semi").select("kind", "value")
        clashes = drawn.join(shared, ["kind", "surrogate"]).where("value != holder").select("kind", "value").union(taken).distinct()
        clashes = stage(clashes.withColumn("clash", F.lit(True)), "clashes")
        if clashes.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        again = drawn.join(clashes, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.when(F.col("clash"), 1).otherwise(0))
        drawn = stage(again.withColumn("surrogate", F.when(F.col("clash"), _drawn(key)).otherwise(F.col("surrogate"))).drop("clash"), "surrogates")


def _written(kind: Column, mention: Column, gender: Column, s: Column) -> Column:
    """The surrogates ``s`` of a mention's parts in the format of the mention."""

    def place(i: Column) -> Column:
        c = F.substr(mention, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substr(mention, F.lit(1), i), "[^A-Z0-9]", ""))
        return F.when(c.rlike("[A-Z0-9]"), F.substr(s[0], at, F.lit(1))).otherwise(c)

    formatted = F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), place), "")
    cyrillic = mention.rlike(r"\p{IsCyrillic}")
    feminine = (gender == "female") | mention.rlike("^[^ ]+[ая]$")  # a surname alone shows it by its ending
    surname = F.concat(F.initcap(F.element_at(s, -1)), F.when(~cyrillic, "r").when(feminine, "ва").otherwise("в"))
    ending = F.when(gender == "female", F.when(cyrillic, "на").otherwise("na")).when(gender == "male", F.when(cyrillic, "н").otherwise("n")).otherwise("")
    given = F.transform(F.slice(s, 1, F.size(s) - 1), lambda name: F.concat(F.initcap(name), ending))
    title = F.regexp_extract(mention, f"^{TITLE}", 0)
    return (
        F.when(kind == "email", F.concat_ws("@", s[0], s[1])).when(kind == "ip", s[0])
        .when(kind == "person", F.concat(title, F.concat_ws(" ", given, surname))).otherwise(formatted)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_mentions``, the number of replacements."""
    none = F.array().cast("array<string>")
    others = [c for c in docs.columns if c.lower() not in ("text", "n_mentions")]
    kept = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(others)]  # free of the names used here
    marked = docs.select(*kept, "text", F.coalesce(F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)), none).alias("mentions"))
    marked = marked.withColumn("pattern", _pattern(F.col("mentions"))).withColumn("blob", F.sha2("text", 256))
    more = F.when(F.col("pattern") != MENTION, F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    marked = stage(marked.withColumn("mentions", F.coalesce(more, "mentions")), "marked-texts")  # searched once, read three times
    # Mentions are looked up by content, so that copies and rows without a key need no care.
    mentions = stage(marked.where(F.size("mentions") > 0).select("blob", F.explode(F.array_distinct("mentions")).alias("mention")).distinct(), "mentions")
    kinds = stage(_spread(mentions.select("mention").distinct()).withColumn("is", _kind(F.col("mention"))), "mention-kinds")
    found = _parts(F.col("is"), F.col("mention"), F.col("gender"))
    parts = stage(_with_gender(kinds).select("mention", "is", "gender", F.posexplode(found).alias("at", "part")), "mention-parts")
    surrogates = _surrogates(parts.select("part.kind", "part.value").distinct(), key)
    named = parts.select("mention", "is", "gender", "at", "part.*").join(surrogates, ["kind", "value"]).groupBy("mention", "is", "gender")
    named = named.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("s"))
    written = stage(_spread(named).select("mention", _written(F.col("is"), F.col("mention"), F.col("gender"), F.col("s")).alias("written")), "written")
    maps = mentions.join(written, "mention").groupBy("blob").agg(F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("written"))

    between = F.split("text", F.col("pattern"), -1)
    replaced = F.zip_with(between, "mentions", lambda gap, m: F.concat(gap, F.coalesce(F.element_at("written", F.coalesce(m, F.lit(""))), F.lit(""))))
    back = [F.col(f"kept_{i}").alias(c) for i, c in enumerate(others)]
    count = F.size("mentions").alias("n_mentions")
    changed = marked.where(F.size("mentions") > 0).join(maps, "blob").select(*back, F.array_join(replaced, "").alias("text"), count)
    same = marked.where(F.size("mentions") == 0).select(*back, "text", count)
    return changed.union(same)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced; give ``key`` a secret value to keep the mapping private."""
    docs = read_documents(spark, data_dir)
    return pseudonymise(docs.select("doc_id", "text"), key)
