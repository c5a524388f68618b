"""Replacing personal data with surrogates.

E-mail addresses, telephone, payment card, bank account and social security
numbers, network addresses, dates of birth and names after a title are replaced by
invented ones of the same kind. A surrogate follows from a secret key and the
original, so the same person stays the same person in all documents, and it keeps
the form of the original: script, case, length and separators, the gender of
names, the check digits of cards and accounts. Where a name was found, its parts
are replaced in the rest of the document too. Surrogates are checked against each
other and against all originals and drawn anew on a clash, so that different
originals stay different and nobody's real data is made up. Dates of birth are too
few for that: two of them may share a surrogate.

The key comes from outside. Whoever has it can test guesses of an original;
without it the surrogates, made with SHA-256, tell nothing.
"""

from __future__ import annotations

import os
from itertools import count
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.spans import matches, replaced
from assaylake.llm.tables import by_merge, materialise, read_table

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
_MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
_OTHER_TITLES = ("Dr", "Prof", "Professor", "Доктор")
#: Greetings to somebody without a name.
_NOBODY = ("All", "Colleague", "Customer", "Editor", "Friend", "Guest", "Hiring", "Madam", "Member", "Reader", "Sir", "Team", "User")
_TITLE = (rf"(?:(?:{'|'.join((*_FEMALE_TITLES, *_MALE_TITLES, *_OTHER_TITLES))})\.?"
          rf"|Dear(?= (?!{'|'.join(_NOBODY)})\p{{Lu}}[\p{{L}}'-]+ \p{{Lu}}\p{{Ll}}))")
_BORN = r"(?:[Bb]orn(?: on)?|[Dd]ate of birth:?|DOB:?|[Gg]eboren am|[Nn]ée? le|[Nn]acid[oa] el)"
#: Kind and pattern, in the order in which they are tried at a place.
KINDS = (
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"),
    ("phone", r"(?<![0-9A-Za-z.+])(?:\+?[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
              r"|(?<![0-9A-Za-z.+])\+[0-9]{1,3}[ .-][0-9]{2,4}[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
              r"|(?<![0-9A-Za-z.+-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
              r"|(?<![0-9A-Za-z.+-])0[0-9]{2,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])"),
    ("social", r"(?<![0-9A-Za-z.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"),
    ("account", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"),
    ("birth", rf"(?<!\p{{L}}){_BORN} [0-9]{{1,4}}(?<mark>[./-])[0-9]{{1,2}}\k<mark>[0-9]{{2,4}}(?![0-9])"),
    ("address", rf"(?<![0-9A-Za-z.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9A-Za-z]|\.[0-9])"
                r"|(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"),
    ("card", r"(?<![0-9A-Za-z])[0-9]{4}(?<gap>[ -]?)[0-9]{4}\k<gap>[0-9]{4}\k<gap>[0-9]{4}(?![0-9A-Za-z])"
             r"|(?<![0-9A-Za-z])3[47][0-9]{2}(?<space>[ -]?)[0-9]{6}\k<space>[0-9]{5}(?![0-9A-Za-z])"),
    ("name", rf"(?<!\p{{L}}){_TITLE} \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"),
)
ANY_KIND = "|".join(pattern for _, pattern in KINDS)

#: Letters that stand in for each other.
_ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_FEMALE_NAMES = ("Anna", "Clara", "Elena", "Greta", "Irene", "Julia", "Laura", "Marta", "Nora", "Paula", "Rosa", "Vera")
_MALE_NAMES = ("Anton", "Bruno", "Carlos", "Daniel", "Emil", "Hugo", "Jonas", "Lucas", "Martin", "Oscar", "Paul", "Victor")


def _keyed(secret: str, *parts: Column) -> Column:
    """A number that nobody can tell from its parts without the secret."""
    digest = F.sha2(F.concat_ws("\n", F.lit(secret), *[p.cast("string") for p in parts], F.lit(secret)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _pick(key: Column, letters: str) -> Column:
    return F.substring(F.lit(letters), F.pmod(key, F.lit(len(letters))).cast("int") + 1, F.lit(1))


def _disguise(value: Column, key: Column, alphabets: tuple[str, ...] = _ALPHABETS) -> Column:
    """Replace every letter and digit of a string by another of its sort, chosen by a hash of ``key`` and its place."""
    def stand_in(letter, place):
        draw = F.xxhash64(key, place)
        lower = F.lower(letter)
        other = F.when(letter.rlike("[0-9]"), _pick(draw, "0123456789"))
        for letters in alphabets:
            other = other.when(F.instr(F.lit(letters), lower) > 0, _pick(draw, letters))
        other = other.when(letter.rlike(r"\p{L}"), _pick(draw, "aeiou"))
        return F.when(letter == lower, F.coalesce(other, letter)).otherwise(F.upper(F.coalesce(other, letter)))

    return F.array_join(F.transform(F.split(value, ""), stand_in), "")


def luhn_sum(number: Column) -> Column:
    """Check sum of a card number; a valid one is divisible by ten."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))

    def weigh(digit, place):
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, x: total + x)


def account_rest(number: Column) -> Column:
    """Remainder of a bank account number by 97; a valid one leaves 1."""
    plain = F.replace(number, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, 1, 4)), "")

    def add(rest, sign):
        letter = F.ascii(sign) - 55  # A counts as 10, B as 11 and so on
        return F.when(sign.rlike("[0-9]"), rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(turned, F.lit(0), add)


def kind_of(value: Column) -> Column:
    """Kind of a string found by ``ANY_KIND``; null for a card or account number with wrong check digits."""
    title = rf"^{_TITLE} "
    return (F.when(F.contains(value, F.lit("@")), "email")
            .when(value.rlike(title), "name")
            .when(value.rlike(rf"^{_BORN} "), "birth")
            .when(F.contains(value, F.lit(":")), "address6")
            .when(value.rlike("^[A-Z]"), F.when(account_rest(value) == 1, "account"))
            .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "social")
            .when(value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), "address")
            .when(value.rlike(r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$"),
                  F.when(luhn_sum(value) % 10 == 0, "card"))
            .otherwise("phone"))


def surrogate(kind: Column, value: Column, key: Column, host_key: Column, family_key: Column) -> Column:
    """Invented string of the same kind and form as ``value``, drawn by keys for it, its host and its family name."""
    plain = _disguise(value, key)
    # The organisation behind an e-mail address stays the same for all its members.
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    site, top = F.regexp_extract(host, r"^(.*)(\.[^.]*)$", 1), F.regexp_extract(host, r"^(.*)(\.[^.]*)$", 2)
    email = F.concat(_disguise(user, key), F.lit("@"), _disguise(site, host_key), top)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(F.xxhash64(key, i), F.lit(254)) + 1).cast("string"))
    body = F.concat(F.substring(value, 1, 2), F.substring(plain, F.lit(3), F.char_length(value) - 3))
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    unchecked = F.concat(F.substring(value, 1, 2), F.lit("00"), F.substring(plain, F.lit(5), F.char_length(value)))
    account = F.concat(F.substring(value, 1, 2), F.lpad((98 - account_rest(unchecked)).cast("string"), 2, "0"),
                       F.substring(unchecked, F.lit(5), F.char_length(value)))
    dates = F.transform(F.regexp_extract_all(value, F.lit("([0-9]+)"), 1), lambda part, i: F.when(
        F.char_length(part) == 4, (1930 + F.pmod(F.xxhash64(key, i), F.lit(75))).cast("string")).otherwise(
        F.lpad((1 + F.pmod(F.xxhash64(key, i), F.when(F.char_length(part) == 1, 9).otherwise(12))).cast("string"), F.char_length(part), F.lit("0"))))
    birth = F.concat(F.regexp_extract(value, "^[^0-9]*", 0), F.replace(
        F.array_join(dates, "/"), F.lit("/"), F.regexp_extract(value, "[0-9]([./-])[0-9]", 1)))
    country = F.regexp_extract(value, r"^\+[0-9]*", 0)
    phone = F.concat(country, F.substring(plain, F.char_length(country) + 1, F.char_length(value)))
    words = F.split(value, " ")
    female = value.rlike(rf"^(?:{'|'.join(_FEMALE_TITLES)})\b")
    male = value.rlike(rf"^(?:{'|'.join(_MALE_TITLES)})\b") | words[1].isin(*_MALE_NAMES)
    given = (F.when(female | words[1].isin(*_FEMALE_NAMES), _choose(key, _FEMALE_NAMES))
             .when(male, _choose(key, _MALE_NAMES)).otherwise(_choose(key, _FEMALE_NAMES + _MALE_NAMES)))
    last = F.element_at(words, -1)
    family = _disguise(last, family_key)
    latin = words[1].rlike(r"^[\p{IsLatin}'-]+$")
    first = F.when(latin, given).otherwise(_disguise(words[1], key))
    name = F.when(F.size(words) > 2, F.concat_ws(" ", words[0], first, family)).otherwise(F.concat_ws(" ", words[0], family))
    return (F.when(kind == "email", email).when(kind == "address", F.array_join(octets, "."))
            .when(kind == "address6", _disguise(value, key, ("abcdef",))).when(kind == "account", account)
            .when(kind == "birth", birth).when(kind == "social", plain)
            .when(kind == "card", F.concat(body, check.cast("string"))).when(kind == "phone", phone).otherwise(name))


def _choose(key: Column, names: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), F.pmod(key, F.lit(len(names))).cast("int") + 1)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct ``value``, none of them equal to another or to an original.

    Of the originals that draw the same surrogate the smallest keeps it; the
    others draw again.
    """
    originals = entities.select(F.col("value").alias("surrogate"))
    waiting, settled = entities, None
    for attempt in count():
        # Forms with few possibilities grow by a digit when they are used up.
        extra = F.lit("" if attempt < 20 else str(attempt))
        # As columns of their own the keys are computed once, not for every letter.
        keyed = waiting.select(
            "kind", "value", _keyed(secret, F.col("kind"), F.col("value"), F.lit(attempt)).alias("key"),
            _keyed(secret, F.substring_index("value", "@", -1)).alias("host_key"),
            _keyed(secret, F.substring_index("value", " ", -1), F.lit(attempt)).alias("family_key"))
        drawn = materialise(keyed.select("kind", "value", F.concat(
            surrogate(*map(F.col, ("kind", "value", "key", "host_key", "family_key"))), extra).alias("surrogate")), "surrogates-drawn")
        free = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(originals, "surrogate", "left_anti")
        if settled is not None:
            free = free.join(settled.select("surrogate"), "surrogate", "left_anti")
        # Dates of birth are too few to keep them all apart.
        kept = free.select("value", "surrogate").unionByName(drawn.where("kind = 'birth'").select("value", "surrogate")).dropDuplicates(["value"])
        settled = materialise(kept if settled is None else settled.unionByName(kept), "surrogates-settled")
        waiting = materialise(drawn.drop("surrogate").join(settled, "value", "left_anti"), "surrogates-waiting")
        if waiting.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace personal data in ``text``; adds ``replaced``, the number of places.

    Other columns stay; an ``n_chars`` column follows the new text. Null texts
    stay null and texts without personal data stay as they are. Repeated rows
    are treated alike. Numbers in the form of a card or an account with wrong check
    digits are none and stay. Further mentions of a name or a part of it, in the same
    document, get the same part of its surrogate.
    """
    found = docs.select("doc_id", F.explode(F.array_distinct(matches(F.col("text"), ANY_KIND))).alias("value"))
    found = materialise(found.withColumn("kind", kind_of(F.col("value"))).where("kind is not null"), "personal-data")
    surrogates = assign_surrogates(materialise(found.select("kind", "value").distinct(), "personal-values"), secret)
    own = materialise(found.select("doc_id", "kind", "value").distinct().join(surrogates, "value"), "personal-surrogates")
    # The words after the title, each with the word that takes its place.
    words = F.arrays_zip(F.split("value", " ").alias("value"), F.split("surrogate", " ").alias("surrogate"))
    parts = (own.where("kind = 'name'").select("doc_id", F.explode(F.slice(words, 2, 9)).alias("part"))
             .groupBy("doc_id", "part.value").agg(F.min("part.surrogate").alias("surrogate")))
    pairs = F.collect_list(F.struct("value", "surrogate"))
    maps = (own.select("doc_id", "value", "surrogate", F.lit(None).cast("string").alias("name"))
            .unionByName(parts.withColumn("name", F.col("value"))).groupBy("doc_id")
            .agg(F.map_from_entries(pairs).alias("_map"), F.array_sort(F.collect_list("name")).alias("_names")))
    maps = materialise(maps, "personal-maps").withColumnRenamed("doc_id", "_doc_id")
    text, places = F.col("text"), F.col("_places")
    # Names hold letters, apostrophes and hyphens only, so they stand for themselves in a pattern.
    pattern = F.when(F.size("_names") > 0, F.concat(
        F.lit(ANY_KIND + r"|(?<![\p{L}'-])(?:"), F.array_join("_names", "|"), F.lit(r")(?!\p{L})"))).otherwise(ANY_KIND)
    new = F.transform(places, lambda v: F.coalesce(F.try_element_at(F.col("_map"), v), v))
    hit = F.col("_map").isNotNull() & text.isNotNull()
    result = (docs.drop("replaced").join(by_merge(maps), F.col("doc_id") == F.col("_doc_id"), "left")
              .withColumn("_places", F.when(hit, matches(text, pattern)))
              .withColumn("text", F.when(hit, replaced(text, pattern, new)).otherwise(text))
              .withColumn("replaced", F.coalesce(F.size(F.filter(
                  places, lambda v: F.map_contains_key(F.col("_map"), v))), F.lit(0))))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(hit, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return result.drop("_doc_id", "_map", "_names", "_places")


def disguised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with surrogates for personal data.

    The key is taken from the environment variable SURROGATE_KEY. Without it a new
    one is drawn and forgotten, and the surrogates of two runs have nothing in common.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or token_hex(32)).select("doc_id", "text", "replaced")
