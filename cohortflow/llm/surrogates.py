"""Replace personal data by made-up values of the same type and form.

Every entity found in a text (mail and network addresses, phone, card and identity
numbers, access tokens, names of persons) is replaced by a value derived from a secret
key and the entity itself.  The same entity therefore gets the same surrogate in every
document, without a table of all entities.  A check over the corpus finds the entities
whose surrogates would coincide, with each other or with a real entity, and draws those
anew until all differ.
"""

from __future__ import annotations

from itertools import chain, count as count_from

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .given_names import GIVEN_NAMES, WORD_NAMES
from .tables import fresh_name, keep

SURNAME_PARTS = {
    "latin": ("ba", "cor", "den", "fal", "gar", "hol", "kel", "lan", "mor", "nis", "pel", "ros", "sel", "tor", "ver", "win"),
    "cyrillic": ("бар", "вол", "гор", "дем", "зор", "кал", "лаз", "мир", "нов", "пол", "рог", "сав", "тар", "фед", "хар", "шел"),
}
"""Sixteen syllables per script, one for each hexadecimal digit, that surnames are made of."""

REDRAW_ROW_LIMIT = 200_000
"""Lists of redrawn entities above this many rows are joined by shuffle."""

ROUNDS = 50
"""Surrogates of the entity's own length are tried so often; later ones are longer."""

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
TOKEN = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
SECRET = r"""(?<=["'])(?<=(?:token|secret|api_key|password)[ ]{0,1}[=:][ ]{0,1}["'])[^"'\s]{8,}+(?=["'])"""
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD_FORM = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
CARD = rf"(?<![\d+.-]){CARD_FORM}(?!\d)"
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# International numbers have 7 to 15 digits; national ones start with 0 (or 8 in Russia),
# or have the groups that are usual in North America or Spain.
PHONE = (
    r"(?=[+(\d])(?<![\d+])(?:\+(?=(?:[ .()-]{0,3}\d){7})(?!(?:[ .()-]{0,3}\d){16})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|(?<!\d[.,-])(?:0[1-9](?:[ .-]?\d\d){4}|0[1-9]\d{9}|\(?(?=(?:[ ()/-]{0,3}\d){9})0\d{2,4}\)?(?: ?[/-] ?| )\d{3,8}(?:[ -]\d{2,5}){0,2}"
    r"|8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d\d[ -]?\d\d|[6-9]\d\d(?:[ -]\d{3}){2}|[6-9]\d\d(?:[ -]\d\d){3}|9\d[ -]\d{3}(?:[ -]\d\d){2}))(?![\d]|[.,-]\d)"
)

TITLES = (
    "Mr Mrs Ms Mx Miss Mister Sir Madam Dr Prof Professor Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle"
    " Señor Señora Señorita Sr Sra Srta Don Doña Signor Signora Господин Госпожа"
    " monsieur madame señor señora don doña господин госпожа"
).split()
FIELDS = "Surname Nom Prénom Nombre Apellido Apellidos Vorname Nachname Имя Фамилия".split()


def _any_of(words: list[str]) -> str:
    """A pattern of all ``words`` that looks at each letter of a text once.

    It is as short as can be: Spark writes it out wherever it describes a plan.
    """
    tails: dict[str, list[str]] = {}
    for word in words:
        if word:
            tails.setdefault(word[0], []).append(word[1:])
    branches = [first + (_any_of(rest) if any(rest) else "") for first, rest in tails.items()]
    if len(branches) == 1 and "" not in words:
        return branches[0]
    letters = "".join(branches)
    one = f"[{letters}]" if len(letters) == len(branches) and letters.isalpha() else f"(?:{'|'.join(branches)})"
    return one + ("?" if "" in words else "")


_ALL_GIVEN = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = _any_of(_ALL_GIVEN)
_SURE = _any_of([name for name in _ALL_GIVEN if name not in WORD_NAMES])
_TITLE = _any_of(TITLES)
_FAMILY = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+(?:-\p{Lu}\p{Ll}++)*+"
_LAST = rf"(?: \p{{Lu}}\.)*+(?: (?:von|van|zu|de|der|den|del|della|di|du|da|la|le|dos)){{0,3}} {_FAMILY}"
_FIELD = rf"(?:{_any_of(FIELDS)}|(?:(?<!\p{{L}} )|(?<=(?:Full|First|Last|Family|Given) ))Name)"
PERSON = (
    rf"(?<!\p{{L}})(?:(?=\p{{Lu}})(?:{_SURE}(?!\p{{L}})(?: {_GIVEN}(?!\p{{L}}))?+(?:{_LAST})?+|{_any_of(list(WORD_NAMES))}{_LAST}"
    rf"|{_FIELD}: {_FAMILY}(?: {_FAMILY}){{0,2}}+)|(?:{_TITLE}\.?|M\.){_LAST}(?: {_FAMILY})?+)(?!\p{{L}})"
)
"""A given name with or without a surname, or any name behind a title or in a name field."""

ENTITY = "|".join((EMAIL, TOKEN, SECRET, ADDRESS, CARD, IDENTITY, PHONE, PERSON))


def _is(value: Column, pattern: str) -> Column:
    return F.rlike(value, F.lit(rf"^(?:{pattern})$"))


def _noise(value: Column, attempt: Column, key: str) -> Column:
    """128 hexadecimal digits that only the holder of the key can derive."""
    seed = F.concat(F.lit(key), F.lit("\n"), attempt.cast("string"), F.lit("\n"), value)
    inner = F.sha2(seed, 512)
    return F.sha2(F.concat(F.lit(key), inner), 512)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _redrawn(value: Column, noise: Column, letters: str = "hex") -> Column:
    """Digits become other digits and letters other letters; all else stays."""
    digits = F.translate(noise, "abcdef", "205846")
    small = F.translate(noise, "0123456789", "ghkmnprstv") if letters == "any" else F.translate(noise, "0123456789", "abcdefabcd")

    def one(c: Column, i: Column) -> Column:
        at = (i % 128 + 1).cast("int")
        return (
            F.when(c.between("0", "9"), F.substring(digits, at, F.lit(1)))
            .when(c.between("a", "z"), F.substring(small, at, F.lit(1)))
            .when(c.between("A", "Z"), F.upper(F.substring(small, at, F.lit(1))))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _hex_redrawn(value: Column, noise: Column) -> Column:
    """A token of as many hexadecimal digits, in the same case."""
    long = F.substring(F.repeat(noise, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(long)).otherwise(long)


def _number(noise: Column, start: int, digits: int) -> Column:
    return F.conv(F.substring(noise, start, digits), 16, 10).cast("bigint")


def _card(value: Column, noise: Column) -> Column:
    """Another number of the same form; its check digit is right if the original's is."""

    def is_valid(number: Column) -> Column:
        return F.call_function("luhn_check", F.translate(number, " -", ""))

    def checked(drawn: Column) -> Column:
        stem = F.left(drawn, F.length(drawn) - 1)
        endings = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda n: F.concat(stem, n.cast("string")))
        return F.when(is_valid(value), F.get(F.filter(endings, is_valid), F.lit(0))).otherwise(drawn)

    return _let(_redrawn(value, noise), checked)


def _given(name: Column, key: str) -> Column:
    """Another given name of the same gender and script; NULL if ``name`` is none."""

    def other(gender: str, script: str, names: list[str]) -> Column:
        turn = F.lit(1) + F.pmod(F.xxhash64(F.lit(key), F.lit(gender), F.lit(script)), F.lit(len(names) - 1))

        def taken(listed: Column) -> Column:
            moved = lambda at: F.when(at > 0, F.get(listed, ((at - 1 + turn) % len(names)).cast("int")))
            return _let(F.array_position(listed, name), moved)

        return _let(F.split(F.lit(" ".join(names)), " "), taken)

    return F.coalesce(*[other(*kind, names) for kind, names in GIVEN_NAMES.items()])


def _surname(value: Column, noise: Column, longer: Column) -> Column:
    def made(script: str) -> Column:
        parts = F.array(*map(F.lit, SURNAME_PARTS[script]))
        syllables = [F.get(parts, _number(noise, 1 + 3 * i, 1).cast("int")) for i in range(29)]
        return F.initcap(F.when(longer, F.concat(*syllables)).otherwise(F.concat(*syllables[:5])))

    return F.concat(F.lit(" "), F.when(F.rlike(value, F.lit(r"\p{IsCyrillic}")), made("cyrillic")).otherwise(made("latin")))


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of one entity other than a whole name; each ``attempt`` gives another.

    A surname is marked by a blank before it.  After ``ROUNDS`` attempts the replacement
    is longer than any entity of its form and has 90 or more random bits, so it is free
    even where every value of the form occurs.
    """
    longer = attempt > ROUNDS

    def typed(noise: Column) -> Column:
        more = F.when(longer, F.substring(noise, 65, 32)).otherwise("")
        mail = F.concat(
            _redrawn(F.substring_index(entity, "@", 1), noise, "any"),
            F.lit("@mail"),
            F.substring(noise, 101, 8),
            more,
            F.lit(".example.org"),
        )
        # 240 to 254 and 2001:db8 are reserved, so no such address belongs to anyone.
        network = F.when(
            longer, F.concat_ws(":", F.lit("2001:db8"), *[F.substring(noise, 1 + 4 * i, 4) for i in range(6)])
        ).otherwise(
            F.concat_ws(".", (F.lit(240) + _number(noise, 1, 4) % 15), *[_number(noise, 5 + 2 * i, 2) for i in range(3)])
        )
        start = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ .(-])|\(?0)", 1)
        phone = F.concat(start, _redrawn(F.substring(entity, F.length(start) + 1, F.length(entity)), noise))
        digits = F.translate(more, "abcdef", "205846")
        return (
            F.when(F.startswith(entity, F.lit(" ")), _surname(entity, noise, longer))
            .when(F.contains(entity, F.lit("@")) & _is(entity, EMAIL), mail)
            .when(_is(entity, r"[0-9A-Fa-f]{32,}"), _hex_redrawn(F.concat(entity, F.translate(more, "abcdef", "000000")), noise))
            .when(_is(entity, r"\d{1,3}(?:\.\d{1,3}){3}"), network)
            .when(_is(entity, CARD_FORM), F.concat(_card(entity, noise), digits))
            .when(_is(entity, r"[+(\d][\d ()./-]+"), F.concat(phone, digits))
            .otherwise(F.concat(_redrawn(entity, noise, "any"), more))
        )

    return _let(_noise(F.lower(entity), attempt, key), typed)


def _is_surname(word: Column) -> Column:
    return _is(word, rf"(?!(?:{_GIVEN}|{_TITLE})$){_FAMILY}")


def _surnames(entity: Column) -> Column:
    """The surnames in a person's name; none for other entities."""
    return F.when(_is(entity, PERSON), F.filter(F.split(entity, " "), _is_surname)).otherwise(F.array().cast("array<string>"))


def entities(text: Column) -> Column:
    """found, all entities in a text in order; surnames, those among them; and the pattern.

    A surname that stands in some person's name is also found where it stands alone.
    """

    def searched(entity: Column) -> Column:
        def again(surnames: Column) -> Column:
            alone = F.concat(entity, F.lit(r"|(?<!\p{L})(?:"), F.array_join(surnames, "|"), F.lit(r")(?!\p{L})"))
            return _let(alone, lambda p: F.struct(F.regexp_extract_all(text, p, F.lit(0)).alias("found"), surnames.alias("surnames"), p.alias("pattern")))

        def checked(found: Column) -> Column:
            surnames = F.array_distinct(F.flatten(F.transform(found, _surnames)))
            once = F.struct(found.alias("found"), F.array().cast("array<string>").alias("surnames"), entity.alias("pattern"))
            return _let(surnames, lambda s: F.when(F.size(s) > 0, again(s)).otherwise(once))

        return _let(F.regexp_extract_all(text, entity, F.lit(0)), checked)

    # The long pattern stands in the plan once.
    return _let(F.lit(ENTITY), searched)


def _drawn_entities(inside: Column) -> Column:
    """The entities of a text that have surrogates of their own: surnames instead of whole names."""
    others = F.filter(inside["found"], lambda e: ~_is(e, PERSON) & ~F.array_contains(inside["surnames"], e))
    return F.array_distinct(F.concat(others, F.transform(inside["surnames"], lambda s: F.concat(F.lit(" "), s))))


def redraws(found: DataFrame, key: str, most: int = ROUNDS) -> DataFrame:
    """folded and attempt for those entities whose first surrogate is not free.

    ``found`` has the column entity.  Entities that differ in case only count as one.
    Of several entities with one surrogate the first in order keeps it; the others, and
    those whose surrogate occurs in the corpus as a real entity, are drawn anew until no
    two coincide: ``most`` times in their own length, then longer.
    """
    real = keep(
        found.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.lower("entity").alias("folded")).agg(F.min("entity").alias("entity")),
        "entities",
    )

    def drawn(rows: DataFrame, attempt: int) -> DataFrame:
        value = F.lower(surrogate(F.col("entity"), F.lit(attempt), key))
        return rows.select("folded", "entity", value.alias("value"), F.lit(attempt).alias("attempt"))

    current = keep(drawn(real, 0), "surrogates")
    for attempt in chain(range(1, most + 1), count_from(ROUNDS + 1)):
        owners = current.groupBy("value").agg(
            F.min(F.struct("attempt", "folded")).alias("owner"), F.count(F.lit(1)).alias("n")
        )
        shared = owners.where("n > 1").select("value", F.col("owner.folded").alias("owner"))
        second = current.join(shared, "value").where("folded != owner").select("folded", "entity")
        genuine = current.join(real.select(F.col("folded").alias("value")), "value", "left_semi")
        again = keep(second.unionByName(genuine.select("folded", "entity")).distinct(), "surrogate-clashes")
        if again.isEmpty():
            break
        kept = current.join(again, "folded", "left_anti")
        current = keep(kept.unionByName(drawn(again, attempt)), "surrogates")
    return current.where("attempt > 0").select("folded", "attempt")


def with_surrogates(documents: DataFrame, key: str, count: str = "n_replaced") -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced, and how many were.

    One row per document, in all its columns; a column named like ``count`` is replaced.
    NULL texts stay NULL.  ``key`` must be secret: whoever has it can test guesses.
    """
    text_key, attempts = fresh_name(documents, "text_key"), fresh_name(documents, "attempts")
    # Texts without entities are left out on reading: a filter here would search all texts twice.
    holders = keep(
        documents.select(F.xxhash64("text").alias(text_key), _let(entities(F.col("text")), _drawn_entities).alias("found")),
        "texts-with-entities",
    ).where(F.size("found") > 0)
    each = holders.select(text_key, F.explode("found").alias("entity"))
    anew = redraws(each, key)
    affected = (
        each.withColumn("folded", F.lower("entity"))
        .join(broadcast_if_small(anew, REDRAW_ROW_LIMIT), "folded")
        .select(text_key, "folded", "attempt")
        .distinct()
        .groupBy(text_key)
        .agg(F.map_from_entries(F.collect_list(F.struct("folded", "attempt"))).alias(attempts))
    )
    affected = keep(affected, "texts-with-redraws")
    tagged = documents.withColumn(text_key, F.xxhash64("text")).join(
        broadcast_if_small(affected, REDRAW_ROW_LIMIT), text_key, "left"
    )

    def drawn(entity: Column) -> Column:
        return surrogate(entity, F.coalesce(F.try_element_at(attempts, F.lower(entity)), F.lit(0)), key)

    def renamed(word: Column) -> Column:
        surname = F.ltrim(_let(F.concat(F.lit(" "), word), drawn))
        return F.coalesce(_given(word, key), F.when(_is_surname(word), surname), word)

    def replaced(inside: Column) -> Column:
        found = inside["found"]

        def other(entity: Column) -> Column:
            is_name = F.array_contains(inside["surnames"], entity) | _is(entity, PERSON)
            return F.when(is_name, F.array_join(F.transform(F.split(entity, " "), renamed), " ")).otherwise(drawn(entity))

        def joined(gap: Column) -> Column:
            return F.concat(
                F.get(gap, F.lit(0)),
                F.array_join(F.transform(found, lambda e, i: F.concat(other(e), F.get(gap, i + 1))), ""),
            )

        return F.struct(
            F.when(F.size(found) > 0, _let(F.split("text", inside["pattern"]), joined)).otherwise(F.col("text")).alias("text"),
            F.greatest(F.size(found), F.lit(0)).alias("n"),
        )

    result = fresh_name(tagged, "result")
    done = tagged.withColumn(result, _let(entities(F.col("text")), replaced))
    others = [c for c in documents.columns if c != count]
    return done.select(
        *[F.col(f"{result}.text").alias(c) if c == "text" else F.col(c) for c in others],
        F.col(f"{result}.n").cast("bigint").alias(count),
    )
