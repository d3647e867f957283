"""Replacing personal data by surrogates.

Detected entities are replaced by made-up ones of the same kind: digits by digits,
letters by letters of the same case and script, a name by a name of the same gender. The
replacement depends on a secret key and the entity alone, so an entity reads the same
wherever it occurs, and a check over all entities keeps different ones apart.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace, fresh_name, small_side

MEN = ["Mr", "Mr.", "Herr", "Monsieur", "Sr.", "Señor", "господин"]
WOMEN = ["Mrs", "Mrs.", "Ms", "Ms.", "Frau", "Madame", "Mme", "Sra.", "Señora", "госпожа"]
TITLES = ["Dr", "Dr.", "Dr.-Ing.", "Prof", "Prof.", "Professor"]  # of either gender

# A key name of any letter case and the sign that gives it a value.
KEY = (r"(?:(?i:pass(?:word|wd|phrase|code|wort)|kennwort|mot de passe|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_ -]?key)"
       r"|(?iu:contraseña|пароль))[\"']?[ \t]*+(?:=>|:?=|:)[ \t]*+")
# In a sentence such as "the secret: never give up", a plain word follows; it isn't a value.
PROSE = r"(?i:secret|token|credentials?):[ \t]++\p{L}++(?=[\s,.;:!?]|$)"
# A value ends at its closing quote; without one, at a blank or a quote that no letter or digit follows.
QUOTED = [rf"{q}(?!{q})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})" for q in "\"'"]
BARE = r"[\"']?[^\s\"']++(?:[\"'](?=[\p{L}\p{N}])[^\s\"']++)*+"
TITLE = (rf"(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(map(re.escape, MEN + WOMEN + TITLES))}) ++)++"
         r"(?:(?:med|dent|vet|phil|rer|nat|pol|oec|jur|iur|h\. ?c)\. ++)*+")
# A part of a name: initials before a further part, or a capitalised word such as McDonald or O'Brien.
PART = r"(?:(?:\p{Lu}\.-?)++(?= ?\p{Lu})|\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+)"
PARTICLES = r"(?:(?:van|von|vom|der|den|dem|de|del|della|di|da|dos|du|la|le|zu|zur|bin|ibn|al|el|ter|ten)[ -]|[dl]['’])*+"

# National phone numbers: an area code in brackets, or groups between dots that are neither a date nor an amount.
NATIONAL = (r"\(\d{2,5}\)[ ./-]?(?:\d{3}[ .-]\d{4}|\d{2}(?:[ .-]\d{2}){2,3}|\d{3,4}[ .-]\d{3,4}|\d{6,8})(?!\d)"
            r"|(?<![\w.])(?:\d{3}\.\d{3}[.-]\d{4}|0\d(?:\.\d{2}){4}|0\d{2,4}\.\d{6,8})(?!\w|\.\d)")

# Dates and amounts are no account or card numbers, although they may have as many digits.
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4})(?!-?\d)"
AMOUNT = r"\d{1,3}(?: \d{3})++(?![ -]?\d)"

# Entities by pattern, with the key name or title before them; of several that match at a place, the first counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": rf"(?!{PROSE}){KEY}(?:{'|'.join([*QUOTED, BARE])})|AKIA[0-9A-Za-z]{{4,}}+",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "phone": rf"\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?[ .-]?\d{{3}}[ .-]?\d{{3,4}}(?!\d)|{NATIONAL}",
    "number": rf"(?<![\w.]|\d[ -])(?!{DATE}|{AMOUNT})\d(?:[ -]?\d){{8,18}}(?![\w]|[ -]\d)",
    "name": rf"{TITLE}{PARTICLES}{PART}(?:[ -]?+{PARTICLES}{PART})*+",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
SECRET_START = rf"^(?:{KEY}[\"']?|AKIA(?=[0-9A-Za-z]++$))"
# Every entity holds one of these characters or follows one of these words.
SIGNS = "[0-9@=:]"
SIGN_WORDS = ["AKIA", *[f"{t} " for t in MEN + WOMEN + TITLES]]

# Names start with one of these and end in syllables drawn by the key.
NAMES = {("man", "latin"): ["Al", "Ben", "Carl", "Dan", "Ed", "Fred", "Greg", "Hugh"],
         ("woman", "latin"): ["Ann", "Beth", "Clar", "Dian", "Em", "Flor", "Grac", "Hel"],
         ("name", "latin"): ["Alex", "Chris", "Jo", "Kim", "Nic", "Rob", "Sam", "Ton"],
         ("name", "cyrillic"): ["Вал", "Жен", "Ник", "Пан", "Саш", "Слав", "Шур", "Юр"],
         ("man", "cyrillic"): ["Бор", "Вад", "Глеб", "Дан", "Ег", "Ив", "Макс", "Ол"],
         ("woman", "cyrillic"): ["Анн", "Вер", "Гал", "Дар", "Ел", "Жан", "Ир", "Мар"]}
ENDINGS = {("man", "latin"): "o", ("woman", "latin"): "a", ("man", "cyrillic"): "ов", ("woman", "cyrillic"): "ова",
           ("name", "latin"): "e", ("name", "cyrillic"): "енко"}
NAMED = sorted({kind for kind, _ in NAMES})
SYLLABLES = {"latin": "bemirosatolukade", "cyrillic": "бемиросатолукаде"}


def _kept(match: Column) -> Column:
    """The start of a match that stays in the text: a key name or a title."""
    return F.regexp_extract(match, f"{SECRET_START}|^{TITLE}", 0)


def _entities(match: Column) -> Column:
    """Kinds and values in a match: one for each part of a name, else one.

    Names are told apart by the title before them. Punctuation that ends a secret may belong to the sentence and isn't part of it.
    """
    kept = _kept(match)
    value = F.substring(match, F.length(kept) + 1, F.length(match))
    kind = F.when(match.rlike(SECRET_START), "secret").when(value.contains("@"), "email").when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
    kind = kind.when(value.rlike(r"^[+(]|^\d+\.[\d.-]+$"), "phone").when(value.rlike(r"^[\d -]+$"), "number")
    for gender, titles in (("woman", WOMEN), ("man", MEN)):
        kind = kind.when(kept.rlike(rf"(?:^| )(?:{'|'.join(map(re.escape, titles))}) "), gender)
    kind = kind.otherwise("name")
    whole = F.when(kind == "secret", F.regexp_replace(value, r"(?<=[^.,;:)\]}>])[.,;:)\]}>]++$", "")).otherwise(value)
    values = F.when(kind.isin(NAMED), F.regexp_extract_all(value, F.lit(PART), F.lit(0))).otherwise(F.array(whole))
    return F.transform(values, lambda v: F.struct(kind.alias("kind"), v.alias("value")))


def _woven(kept: Column, made: Column) -> Column:
    """The pieces of a split text with the replacements between them."""
    return F.array_join(F.zip_with(kept, made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def surrogate(kind: Column, value: Column, key: Column, attempt: Column) -> Column:
    """The keyed replacement of one entity, in its own format."""
    draws = F.sha2(F.concat_ws("|", key, kind, attempt.cast("string"), value), 512)
    digits, small, cyrillic = (F.translate(draws, "0123456789abcdef", to) for to in ("0123456789012345", "bcdfghklmnprstvz", "бвгджзклмнпрстфх"))

    def drawn(source: Column, i: Column) -> Column:
        return F.substring(source, i % 128 + 1, F.lit(1))

    def letter(c: Column, i: Column) -> Column:
        low = F.when(c.rlike(r"\p{IsCyrillic}"), drawn(cyrillic, i)).otherwise(drawn(small, i))
        return (F.when(c.rlike(r"\p{N}"), drawn(digits, i)).when(c.rlike(r"\p{Lu}"), F.upper(low)).when(c.rlike(r"\p{L}"), low).otherwise(c))

    def formatted(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), letter), "")

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(draws, i * 2 + 1, F.lit(2)), 16, 10)), ".")
    ending = F.regexp_extract(value, r"\.[^.]*$", 0)
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    places = F.sequence(F.lit(3), F.least(attempt * 2 + 5, F.lit(128)))  # three syllables, and two more with each further attempt
    for (gender, letters), starts in NAMES.items():
        pick = F.conv(F.substring(draws, 1, 2), 16, 10).cast("int")
        parts = [F.get(F.array(*map(F.lit, starts)), pick % len(starts))]
        parts.append(F.array_join(F.transform(places, lambda i: F.substring(F.lit(SYLLABLES[letters]), F.conv(F.substring(draws, i, F.lit(1)), 16, 10).cast("int") % 8 * 2 + 1, F.lit(2))), ""))
        name = F.when((kind == gender) & (script == letters), F.concat(*parts, F.lit(ENDINGS[gender, letters]))).otherwise(name)
    return (F.when(kind == "ip", octets)
            .when(kind == "email", F.concat(formatted(F.substring(value, F.lit(1), F.length(value) - F.length(ending))), ending))
            .when(kind == "phone", F.concat(country, formatted(F.substring(value, F.length(country) + 1, F.length(value)))))
            .when(kind.isin(NAMED), name)
            .when((kind == "secret") & value.rlike("^[0-9a-f]{1,128}$"), F.substring(draws, F.lit(1), F.length(value)))
            .otherwise(formatted(value)))


def assign(ws: Workspace, entities: DataFrame, key: str) -> DataFrame:
    """One surrogate per entity (kind, value), none shared and none that is itself an entity.

    Clashing entities but the first draw again. Names grow with each attempt, 64 times as
    many forms each time, and draw until all are free. Entities of the other kinds draw as long as that finds
    free forms. Where several draws on end find none, the format has fewer forms than entities, and
    the rest get numbered surrogates, which are always free.
    """
    given, waiting, without = None, entities.withColumn("attempt", F.lit(0)), 0
    for attempt in count():
        draws = F.array(F.lit(attempt))
        if attempt > 2:  # few free forms may be left: try many at once
            draws = F.when(F.col("kind").isin(NAMED), draws).otherwise(F.sequence(F.lit(attempt * 64), F.lit(attempt * 64 + 63)))
        made = (waiting.select("kind", "value", F.explode(draws).alias("draw"))
                .select("kind", "value", "draw", surrogate(F.col("kind"), F.col("value"), F.lit(key), F.col("draw")).alias("surrogate")))
        first = made.groupBy("surrogate").agg(F.min(F.struct("value", "kind", "draw")).alias("first"))
        real = entities.select(F.col("value").alias("surrogate")).distinct()
        free = first.join(real, "surrogate", "left_anti")
        if given is not None:
            free = free.join(given.select("surrogate"), "surrogate", "left_anti")
        new = ws.save(free.groupBy("first.kind", "first.value").agg(F.min_by("surrogate", "first.draw").alias("surrogate")))
        given = new if given is None else given.union(new)
        waiting = ws.save(waiting.select("kind", "value").join(new, ["kind", "value"], "left_anti"))
        without = without + 1 if new.where(~F.col("kind").isin(NAMED)).isEmpty() else 0
        if without == 3:
            numbered = F.concat(F.lit("["), "kind", F.lit("-"), F.sha2(F.concat(F.lit(key), "kind", "value"), 256), F.lit("]"))
            given = given.union(waiting.where(~F.col("kind").isin(NAMED)).select("kind", "value", numbered))
            waiting = waiting.where(F.col("kind").isin(NAMED))
        if waiting.isEmpty():
            return given


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", output: str = "replaced_entities") -> DataFrame:
    """``docs`` with every detected entity replaced, and the number of replacements in ``output``.

    The same entity gets the same surrogate everywhere, different entities get different
    ones, and no surrogate equals an entity found in the corpus. Each part of a name has its own surrogate, which
    also replaces the part where it stands without a title in the same document; a name of several parts counts once. Texts without entities, empty and null texts stay as
    they are. Rows may repeat an id. All columns are kept; ``output`` must be a new name.
    """
    ws = Workspace(docs.sparkSession, "surrogates")
    found, parts, swaps, pattern, owner = (fresh_name(docs, n) for n in ("_found", "_parts", "_swaps", "_pattern", "_owner"))

    def replaced(match: Column) -> Column:
        entities, start = _entities(match), F.length(_kept(match))
        rest = F.substring(match, start + 1, F.length(match))
        made = F.transform(entities, lambda e: F.element_at(swaps, F.concat_ws(":", e["kind"], e["value"])))
        first = F.get(entities, F.lit(0))
        whole = F.concat(F.get(made, F.lit(0)), F.substring(rest, F.length(first["value"]) + 1, F.length(rest)))
        return F.concat(F.substring(match, F.lit(1), start), F.when(first["kind"].isin(NAMED), _woven(F.split(rest, PART, -1), made)).otherwise(whole))

    # A plain search for signs spares most texts the long pattern.
    signs = reduce(lambda a, b: a | b, [F.col(text_col).contains(x) for x in SIGN_WORDS], F.col(text_col).rlike(SIGNS))
    matches = docs.select(F.col(id_col).alias("_id"), F.when(signs, F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), F.lit(0))).alias("found"))
    seen = ws.save(matches.where(F.size("found") > 0).select("_id", F.posexplode(F.flatten(F.transform("found", _entities))).alias("at", "e"))
                   .groupBy("_id", "e.kind", "e.value").agg(F.min("at").alias("at")))
    given = ws.save(seen.join(assign(ws, seen.select("kind", "value").distinct(), key), ["kind", "value"]))
    # Without a title of one gender, a name is the person first named so in the document.
    untitled = (given.where(F.col("kind").isin(NAMED)).groupBy("_id", "value")
                .agg(F.min_by("surrogate", F.struct(F.col("kind") == "name", "at")).alias("surrogate")).withColumn("kind", F.lit("name")))
    entries = given.where("kind != 'name'").drop("at").unionByName(untitled)
    mention = F.when((F.col("kind") == "name") & F.col("value").rlike(r"^\p{L}[\p{L}\p{M}'’]"), F.col("value"))
    names = F.array_join(F.sort_array(F.collect_set(mention), asc=False), "|")
    maps = ws.save(entries.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "value"), "surrogate"))).alias(swaps), names.alias(pattern)))
    joined = docs.join(small_side(maps, 400).withColumnRenamed("_id", owner), docs[id_col].eqNullSafe(F.col(owner)), "left")
    mentions = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?:"), pattern, F.lit(r")(?![\p{L}\p{M}])"))
    joined = joined.withColumn(pattern, F.when(F.col(pattern) == "", ENTITY).otherwise(mentions))
    joined = joined.withColumn(found, F.when(F.col(swaps).isNotNull(), F.regexp_extract_all(F.col(text_col), F.col(pattern), F.lit(0))))
    joined = joined.withColumn(parts, F.when(F.size(found) > 0, F.split(F.col(text_col), F.col(pattern), -1)))
    text = F.when(F.size(found) > 0, _woven(F.col(parts), F.transform(found, replaced))).otherwise(F.col(text_col))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns], F.greatest(F.coalesce(F.size(found), F.lit(0)), F.lit(0)).alias(output))
