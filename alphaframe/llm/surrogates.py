"""Personal data replaced by surrogates of the same kind and format.

Detected values are mail addresses, phone numbers, IP addresses, card numbers, secrets and
names after a form of address, with all other mentions of those names in the same text. A surrogate is drawn from a keyed digest of the value, so one
value has one surrogate in all documents. All distinct values are checked against each
other: where two would get the same surrogate, or one that is itself a value in the texts,
all but one draw again, with more letters each time, so that there are always enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaframe.llm.storage import materialise

_HE, _SHE = "Mr|Herr|Sr|Señor|Monsieur|Господин", "Mrs|Ms|Miss|Frau|Sra|Señora|Mme|Madame|Госпожа"
#: Ranks between a form of address and a name; they are no part of the name.
_RANK = (r"(?:Dr|Dra|Prof|Doktor|Doctor|Professor|Präsident(?:in)?|President[ae]?|Président|Minister|Speaker|Chairman)"
         r"(?!\p{L})")
_TITLE = rf"(?:{_HE}|{_SHE})\.? (?:{_RANK}\.? )*+"
#: A word of a name, without the 's of a possessive.
_WORD = r"\p{Lu}(?:\p{L}|['’](?=\p{Lu})|-(?=\p{L}))+"
#: Endings of a name's cases and plurals, which stay.
_ENDING = r"(?=(?:s|а|у|ым|е)?(?!\p{L}))"
#: Phone numbers by the grouping of France, Germany and Spain, and any with a country code.
_PHONES = "|".join([
    r"(?!0123456789)(?:(?:\+|00)33[ .-]?(?:\(0\) ?)?|0)[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}",
    r"(?:(?:\+|00)49[ .-]?(?:\(0\) ?)?\(?|\(?0)[1-9]\d{1,4}\)?(?: ?[/-] ?| )"
    r"(?:\d{2}(?: \d{2}){2,3}|\d{3,4} \d{3,5}|\d{4,8})(?:-\d{1,4})?",
    r"(?:\+|00)34[ .-]?[6-9](?:[ .-]?\d){8}",
    r"[6-9]\d{2}(?:(?: \d{3}){2}|(?:-\d{3}){2}|(?: \d{2}){3})|9\d \d{3} \d{2} \d{2}",
    r"\+(?=(?:[ .()-]{0,2}\d){8,15}(?!\d))[1-9]\d{0,2}(?: ?\(\d{1,5}\))?(?:[ .-]?\d{2,5}){2,5}",
])
#: Kinds of values, tried in this order at each place.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             rf"|(?<![\p{{L}}\d+])(?<!\d[ .,/-])(?:{_PHONES})(?!\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-f]*\d)[0-9a-f]{32,64}(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?!{_RANK}){_WORD}(?: {_WORD})?",
}
_ANY = "|".join(PATTERNS.values())
#: What a text needs for any pattern to match.
_HINT = rf"@|\d[\d.)( -]|[a-f\d]{{16}}|(?<!\p{{L}})(?:{_HE}|{_SHE})\.? \p{{Lu}}"
#: What stays of a number: the country code, or the 0 before an area code.
_PREFIX = r"^(?:(?:\+\d{1,3}|00\d\d)[ .-]?\(0\)|\+(?:\d{1,3}(?=[ .(-])|1|7|33|34|49)|00\d\d|\(?0)"
#: Scripts by a class of letters, each with the letters that stand in for each other.
_ALPHABETS = {
    r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{IsLatin}": "abcdefghijklmnopqrstuvwxyz",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшыэюя",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह", r"\p{IsThai}": "กขคงจฉชซญดตถทธนบปผพฟภมยรลวสหอ",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초코토포호구누두루무부수우주추쿠투푸후",
    r"\p{IsHan}": "安白春大东方高光国海和花华家江金开乐林龙美明南平青清仁山生石水天文西小新星雪阳玉云正中子",
}
#: Syllables of invented names, and their endings for women and men, by script.
_SYLLABLES = {
    r"^\p{IsCyrillic}": ("Ба Ве Го Да Ке Ли Мо На По Ре Са То Фи Ву Зо Ру", "ина", "ин"),
    r"^\p{IsGreek}": ("Βα Γε Δο Ζα Θε Κι Λο Μα Νο Πε Ρα Σο Τι Φα Χο Ρυ", "νη", "νος"),
    "": ("Ba Ve Go Da Ke Li Mo Na Po Re Sa To Fi Wu Zo Ru", "na", "n"),
}


def _number(digest: Column, at: Column, below: int) -> Column:
    """A number from 0 to ``below`` - 1 out of the hexadecimal digest, by position."""
    return F.conv(F.substring(F.sha2(F.concat(digest, at.cast("string")), 256), 1, 8), 16, 10).cast("long") % below


def _redraw(value: Column, digest: Column, digits_from: int | Column = 0) -> Column:
    """``value`` with each letter and digit replaced by one of its script, case and kind.

    Letters of a script that is not listed become Latin ones, so none stays.
    """
    def char(c: Column, i: Column) -> Column:
        def letter(letters: str) -> Column:
            return F.substring(F.lit(letters), (_number(digest, i, len(letters)) + 1).cast("int"), F.lit(1))

        new = F.when(c.rlike(r"\p{Nd}"), F.when(i >= digits_from, _number(digest, i, 10).cast("string")).otherwise(c))
        new = new.when(~c.rlike(r"\p{L}"), c)
        for found, letters in _ALPHABETS.items():
            new = new.when(c.rlike(found), letter(letters))
        return new.otherwise(letter(_ALPHABETS[r"\p{IsLatin}"]))

    return F.array_join(F.transform(F.split(value, ""), char), "")


def _name_part(word: Column, digest: Column, she: Column, draw: Column) -> Column:
    """An invented name in the script of ``word`` with an ending that fits the gender.

    Each further ``draw`` has one more syllable, and so 16 times as many names."""
    def by_script(part: Callable[[str, str, str], Column]) -> Column:
        return F.coalesce(*[F.when(word.rlike(script), part(*texts)) for script, texts in _SYLLABLES.items()])

    syllables = F.split(by_script(lambda parts, _she, _he: F.lit(parts)), " ")
    parts = F.transform(F.sequence(F.lit(1), draw + 4), lambda i: F.element_at(
        syllables, (_number(digest, i, 16) + 1).cast("int")))
    ending = by_script(lambda _parts, hers, his: F.when(she, hers).otherwise(his))
    return F.concat(F.initcap(F.lower(F.array_join(parts, ""))), ending)


def _units(value: Column) -> Column:
    """The parts of a value that get surrogates of their own: words of a name, or all of it."""
    is_name, she = value.rlike(rf"^(?:{_HE}|{_SHE})\.? "), value.rlike(rf"^(?:{_SHE})\.? ")
    words = F.split(F.regexp_replace(value, f"^{_TITLE}", ""), " ")
    return F.when(is_name, F.transform(words, lambda w: F.concat(F.when(she, "f ").otherwise("m "), w))).otherwise(
        F.array(value))


def _names(values: Column) -> Column:
    """The units of ``values`` that are words of a name, in order."""
    return F.array_distinct(F.filter(F.flatten(F.transform(values, _units)), lambda u: u.rlike("^[fm] ")))


def _all_mentions(names: Column) -> Column:
    """A pattern for any value, and for the words of ``names`` without a form of address."""
    # Backwards in order, a name comes before the shorter ones that it starts with.
    words = F.sort_array(F.transform(names, lambda u: F.substring(u, 3, 1000)), asc=False)
    return F.concat(F.lit(_ANY + r"|(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(f"){_ENDING}"))


def _surrogate(unit: Column, key: str, draw: Column) -> Column:
    """The surrogate of one unit at its ``draw``-th attempt.

    Names and mail addresses get longer with each attempt, numbers only after many.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), unit, draw.cast("string")), 256)
    domain = F.substring_index(unit, "@", -1)
    host = _redraw(F.regexp_replace(domain, r"\.[^.]+$", ""), F.sha2(F.concat(F.lit(key), domain), 256))
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_number(digest, i, 254) + 1).cast("string"))
    return (F.when(unit.contains("@"), F.concat(_redraw(F.concat(F.substring_index(unit, "@", 1), F.repeat(F.lit("x"), draw)), digest), F.lit("@"), host,
                                                F.regexp_extract(domain, r"\.[^.]+$", 0)))
            .when(unit.rlike("^[fm] "), _name_part(F.substring(unit, 3, 1000), digest, unit.startswith("f "), draw))
            .when(unit.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.array_join(octets, "."))
            .when(unit.rlike("^[0-9a-f]{32,64}$"), F.substring(F.concat(digest, F.reverse(digest)), F.lit(1), F.length(unit)))
            .otherwise(_redraw(F.concat(unit, F.repeat(F.lit("0"), draw - 8)), digest, F.length(F.regexp_extract(unit, _PREFIX, 0)))))


def draws(values: DataFrame, key: str) -> DataFrame:
    """How often each ``unit`` has to draw again for all surrogates to differ.

    Returns unit and draw for those that do. A surrogate that is itself one of the units
    counts as taken, so no text gets the real data of another.
    """
    units = materialise(values.distinct().withColumn("draw", F.lit(0)), "units")
    originals = units.select(F.regexp_replace("unit", "^[fm] ", "").alias("surrogate"), F.lit(True).alias("real")).distinct()
    while True:
        drawn = materialise(units.withColumn("surrogate", _surrogate(F.col("unit"), key, F.col("draw"))), "drawn")
        first = drawn.groupBy("surrogate").agg(F.min("unit").alias("first"), F.count(F.lit(1)).alias("n"))
        taken = first.join(originals, "surrogate", "left").where("n > 1 or real")
        lost = drawn.join(taken, "surrogate").where("real or unit != first").select("unit", F.lit(1).alias("more"))
        lost = materialise(lost, "lost")
        if lost.isEmpty():
            return units.where("draw > 0")
        units = materialise(units.join(lost, "unit", "left").select(
            "unit", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw")), "units")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and n_replaced: how many values.

    Nulls stay null, and texts without personal data stay as they are. The same ``key`` gives
    the same surrogates for the same texts. All rows and other columns are kept. A name without
    a form of address has the surrogate of its first mention with one.
    """
    found = F.when(F.col(text).rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))
    units = docs.select(F.explode(found).alias("value")).select(F.explode(_units(F.col("value"))).alias("unit"))
    again = draws(units, key)
    hits, names = F.col("_hits"), F.col("_names")
    marked = docs.withColumn("_hits", F.coalesce(found, F.array().cast("array<string>"))).withColumn("_names", _names(hits))
    marked = marked.withColumn("_any", F.when(F.size(names) > 0, _all_mentions(names)).otherwise(F.lit(_ANY)))
    marked = marked.withColumn("_hits", F.when(F.size(names) > 0, F.regexp_extract_all(
        text, F.col("_any"), F.lit(0))).otherwise(hits))
    if not again.isEmpty():
        # Few units draw again; each document that holds one gets them as a map.
        keyed = materialise(docs.select(text).where(F.size(found) > 0).select(F.sha2(text, 256).alias("_digest"), F.explode(
            F.array_distinct(F.flatten(F.transform(found, _units)))).alias("unit")).distinct().join(again, "unit").groupBy(
            "_digest").agg(F.map_from_entries(F.collect_list(F.struct("unit", "draw"))).alias("_draws")), "redrawn")
        marked = marked.withColumn("_digest", F.when(F.size(hits) > 0, F.sha2(text, 256))).join(
            keyed, "_digest", "left").drop("_digest")
    else:
        marked = marked.withColumn("_draws", F.lit(None).cast("map<string,int>"))

    def replaced(value: Column) -> Column:
        mentioned = F.slice(F.filter(names, lambda u: F.substring(u, 3, 1000) == value), 1, 1)
        new = F.transform(F.when(F.size(mentioned) > 0, mentioned).otherwise(_units(value)), lambda u: _surrogate(
            u, key, F.coalesce(F.element_at("_draws", u), F.lit(0))))
        return F.concat(F.regexp_extract(value, f"^{_TITLE}", 0), F.array_join(new, " "))

    gaps = F.split(text, F.col("_any"), -1)
    joined = F.concat(F.array_join(F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, value: F.concat(
        gap, replaced(value))), ""), F.element_at(gaps, -1))
    return marked.withColumn("n_replaced", F.size(hits)).withColumn(
        text, F.when(F.size(hits) > 0, joined).otherwise(F.col(text))).drop("_hits", "_names", "_any", "_draws")
