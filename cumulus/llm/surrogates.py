"""Personal data replaced by keyed, consistent surrogates.

The same value gets the same surrogate wherever it occurs, and different
values never share one, so a text still tells who is who.  Surrogates keep the
type and form of what they replace: digits stay digits, separators stay in
place, card numbers keep a valid check digit, and a person's name keeps its
title, gender and script.  Without the key they can't be traced back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.storage import materialize

#: Titles that announce a person's name, with the gender they tell.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "господин", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "госпожа", "Госпожа"],
    "n": ["Mx", "Dr", "Prof", "доктор", "Доктор"],
}
#: Common given names by language and gender.  Names that are plain words as well
#: (Mark, Rose, Will) are left out, as a full name is recognised by its first word.
GIVEN_NAMES = {
    "en": {
        "m": "James John Robert Michael David William Richard Joseph Charles Christopher Daniel Matthew Anthony Steven Andrew Kevin Brian George Edward Peter Henry",
        "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Margaret Emily Michelle Amanda Laura Rachel Helen Jane Alice",
    },
    "fr": {
        "m": "Jean Pierre Michel Philippe Alain Nicolas Christophe Laurent Frédéric François Julien Antoine Guillaume Jacques Louis",
        "f": "Marie Nathalie Isabelle Sylvie Catherine Françoise Valérie Christine Céline Émilie Chloé Camille Aurélie Hélène Sophie",
    },
    "de": {
        "m": "Thomas Andreas Stefan Wolfgang Klaus Jürgen Hans Uwe Matthias Markus Tobias Sebastian Florian Lukas Karl",
        "f": "Anna Ursula Monika Petra Sabine Renate Katharina Claudia Birgit Heike Stefanie Julia Lena Greta Johanna",
    },
    "es": {
        "m": "José Antonio Juan Manuel Francisco Luis Javier Carlos Miguel Alejandro Pedro Pablo Sergio Fernando Jorge",
        "f": "María Maria Carmen Ana Isabel Josefa Lucía Cristina Marta Elena Paula Raquel Beatriz Teresa Sofía",
    },
    "ru": {
        "m": "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Павел",
        "f": "Анна Мария Елена Ольга Наталья Татьяна Ирина Екатерина Светлана Юлия",
    },
}
#: Languages in which two names commonly follow a given name.
TWO_SURNAMES = {"es", "ru"}
#: Words that turn a person's name before them into that of a place or thing.
NAMED_AFTER = (
    "Street Avenue Road Square Park Bridge Station Airport University College School Hospital Church County Island River Lake Foundation Institute Prize Award "
    "License Platz Universität Stiftung Schule Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
)

_TITLE = "(?:" + "|".join(sorted((t for names in TITLES.values() for t in names), key=len, reverse=True)) + r")\.?"

_GAP = r"[ .()/-]{0,3}"
#: Ways to write a phone number; where several fit, the first wins.
PHONES = {
    "North America": r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    "abroad, of known length": rf"(?:\+|00)(?:1(?:{_GAP}\d){{10}}|3[34](?:{_GAP}0\))?(?:{_GAP}\d){{9}})",
    "abroad": rf"(?:\+|00(?=4[139]|[1-9]\d{{0,2}}[ ./(-]))(?=(?:{_GAP}\d){{8}})[1-9]\d{{0,2}}(?:{_GAP}\d{{1,4}}(?!\d)){{0,5}}(?:{_GAP}\d{{5,12}})?",
    "France": r"(?<!\d[.,-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    "Germany": r"(?<!\d[.,-])(?!\d{4}(?:[ -]\d{4}){3}(?!\w))(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})(?: ?[/-] ?| )(?:\d{5,9}(?:-\d{1,4})?|\d{2,4}(?: \d{2,4}){1,3})",
    "France or Germany, in one piece": r"(?<!\d[.,-])(?<!ISBN[-: 0-9]{0,6})0(?:[1-9]\d{8,9}|1[567]\d{9})",
    "Spain": r"(?<!\d[.,-])(?<!(?<!\d)\d )(?:[6-9]\d\d(?:[ -]\d{3}[ -]\d{3}|(?:[ -]\d\d){3})|[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d)",
    "after a word for it": r"(?<=(?iu:phone|fono?|t[eé]l|fax|mobile?|m[oó]vil|handy|portable|whatsapp)[.:]{0,2} ?)\d{7,12}",
}

#: A word of a name, with initials and particles before it.
_WORD = (
    r"(?:(?: \p{Lu}(?:\.(?:-?\p{Lu}\.)*+)?(?= )| (?:van|von|zu|de|del|della|di|da|du|der|den|la|le)){0,3}+"
    rf" (?!(?:{'|'.join(NAMED_AFTER.split())})(?!\p{{L}}))(?=\p{{Lu}}['’]?\p{{L}})\p{{Lu}}\p{{L}}*+(?:['’-](?![sS](?!\p{{L}}))\p{{L}}++)*+)"
)

#: What counts as personal data, by type; of overlapping finds the first wins.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "token": r"(?<!\w)[0-9A-Fa-f]{32,128}(?!\w)",
    "phone": rf"(?<![\w+])(?=[+(\d])(?:{'|'.join(PHONES.values())})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "name": rf"(?<!\w){_TITLE}{_WORD}{{1,3}}",
}


def _listed(given_names: dict[str, dict[str, str]], gender: str = "mf", two_surnames: bool | None = None) -> list[str]:
    """The given names of a gender, or of languages with one or two surnames."""
    chosen = [names for language, names in given_names.items() if two_surnames in (None, language in TWO_SURNAMES)]
    return sorted({name for names in chosen for g in gender for name in names.get(g, "").split()})


def patterns(given_names: dict[str, dict[str, str]] = GIVEN_NAMES) -> dict[str, str]:
    """``PATTERNS`` and full names that start with one of ``given_names``."""
    several = [(_listed(given_names, two_surnames=two), surnames) for two, surnames in ((False, 1), (True, 2))]
    full = "|".join(rf"(?:{'|'.join(names)})(?!\p{{L}})(?:-\p{{Lu}}\p{{L}}++)?(?: (?:{'|'.join(names)})(?!\p{{L}}))?{_WORD}{{1,{n}}}" for names, n in several if names)
    return PATTERNS | ({"full name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_-])(?<!(?:San|Santa|Saint|Sankt|St\.?) )(?:{full})"} if full else {})

#: What a phone number's surrogate keeps: its country code, or the 0 before an area code.
PREFIX = r"^(?:(?:\+|00)(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0)?"

#: Letters and digits of a kind replace each other.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Syllables of invented names, and the endings of given names by gender and of
#: surnames, in each script.
SYLLABLES = {
    "latin": ["ba", "do", "fe", "ga", "ki", "lo", "mi", "na", "po", "ra", "se", "ta", "ve", "wi", "zo", "hu"],
    "cyrillic": ["ба", "до", "фе", "га", "ки", "ло", "ми", "на", "по", "ра", "се", "та", "ве", "жи", "зо", "ху"],
}
ENDINGS = {
    "latin": {"m": "rik", "f": "lia", "n": "ren", "surname": "mer"},
    "cyrillic": {"m": "рик", "f": "лия", "n": "рен", "surname": "ченко"},
}
#: Tries after which surrogates grow longer, so that distinct ones never run out.
PATIENCE = 6


def _byte(seed: Column, i: Column | int) -> Column:
    """The ``i``-th number from 0 to 65535 that a hexadecimal seed yields."""
    return F.conv(F.substr(seed, F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")


def _same_form(value: Column, seed: Column) -> Column:
    """``value`` with every letter and digit replaced by one of its kind."""

    def other(char: Column, i: Column) -> Column:
        chosen = F.when(F.lit(False), char)
        for kind, letters in ALPHABETS.items():
            chosen = chosen.when(char.rlike(f"^{kind}$"), F.substr(F.lit(letters), F.pmod(_byte(seed, i), F.lit(len(letters))) + 1, F.lit(1)))
        return chosen.otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _checked(number: Column) -> Column:
    """Whether a card number's check digit is right."""
    return F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its checksum right."""
    front = F.substr(number, F.lit(1), F.length(number) - 1)
    digit = F.filter(F.split(F.lit("0123456789"), ""), lambda d: _checked(F.concat(front, d)))[0]
    return F.concat(front, digit)


def _name(kind: Column, seed: Column, length: Column) -> Column:
    """An invented name of the script and gender that ``kind`` tells."""
    built = F.when(F.lit(False), "")
    for script, endings in ENDINGS.items():
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        stem = F.array_join(F.transform(F.sequence(F.lit(1), length), lambda i: syllables[F.pmod(_byte(seed, 5 * i), F.lit(16))]), "")
        for role, ending in endings.items():
            built = built.when(kind == f"{script} {role}", F.initcap(F.concat(stem, F.lit(ending))))
    return built


def surrogate(kind: Column, value: Column, tries: Column, key: str) -> Column:
    """The surrogate of a value on its ``tries``-th attempt, counted from 0."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, tries, value), 512)
    extra = F.greatest(tries - PATIENCE, F.lit(0))
    octets = F.concat_ws(".", F.pmod(_byte(seed, 0), F.lit(223)) + 1, *[F.pmod(_byte(seed, 4 * i), F.lit(256)) for i in (1, 2, 3)])
    longer = F.concat(value, F.repeat(F.lit("0"), extra))
    top = F.regexp_extract(value, r"(\.[^.@]+)$", 1)
    address = F.concat(F.repeat(F.lit("x"), extra), F.substr(value, F.lit(1), F.length(value) - F.length(top)))
    country = F.regexp_extract(longer, PREFIX, 0)
    hexadecimal = F.substr(seed, F.lit(1), F.length(value))
    return (
        F.when(kind == "ip", octets)
        .when(kind == "token", F.when(value.rlike("[A-F]"), F.upper(hexadecimal)).otherwise(hexadecimal))
        .when(kind == "phone", F.concat(country, _same_form(F.substr(longer, F.length(country) + 1), seed)))
        .when(kind == "email", F.concat(_same_form(address, seed), top))
        .when((kind == "card") & _checked(value), _with_check_digit(_same_form(longer, seed)))
        .when(kind.isin("card", "ssn"), _same_form(longer, seed))
        .otherwise(_name(kind, seed, 2 + tries))
    )


def entity_parts(entity: Column, given_names: dict[str, dict[str, str]] = GIVEN_NAMES) -> Column:
    """What of an entity is replaced: ``array<struct<i,kind,value>>``.

    A name gives one part for every given name and surname, with its place
    among the words, so that each is replaced alike wherever it stands.
    """
    # So few digits are a phone number only by the word before them.
    kind = F.when(entity.rlike(r"^\d{7,12}$"), "phone")
    for name, pattern in patterns(given_names).items():
        kind = kind.when(entity.rlike(f"^(?:{pattern})$"), name)
    script = F.when(entity.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    words = F.split(entity, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    is_title = title.isin(sum(TITLES.values(), []))
    first = F.when(is_title, 1).otherwise(0)
    listed = {g: F.array(*map(F.lit, _listed(given_names, g) or [""])) for g in "mf"}
    forename = lambda w: F.substring_index(w, "-", 1)
    gender = lambda w: (
        F.when(title.isin(TITLES["m"]), "m").when(title.isin(TITLES["f"]), "f")
        .when(F.array_contains(listed["m"], forename(w)), "m").when(F.array_contains(listed["f"], forename(w)), "f").otherwise("n")
    )
    given = lambda w, i: (i < F.size(words) - 1) & ((i == first) | F.array_contains(F.concat(*listed.values()), forename(w)))
    role = lambda w, i: F.when(given(w, i), gender(w)).otherwise("surname")
    names = F.transform(words, lambda w, i: F.struct(i.alias("i"), F.concat_ws(" ", script, role(w, i)).alias("kind"), F.lower(w).alias("value")))
    names = F.filter(names, lambda n: (n["i"] >= first) & words[n["i"]].rlike(r"^\p{Lu}['’]?\p{L}"))
    whole = F.array(F.struct(F.lit(0).alias("i"), kind.alias("kind"), entity.alias("value")))
    return F.when(kind.isin("name", "full name"), names).otherwise(whole)


def _renamed(name: Column, parts: Column, key: str) -> Column:
    """``name`` with the words that ``parts(i, surrogate)`` tell replaced, and
    initials by other letters; titles and particles stay."""
    news = F.map_from_entries(F.transform(parts, lambda p: F.struct(p["i"], p["surrogate"])))

    def new(word: Column, i: Column) -> Column:
        initials = F.upper(_same_form(word, F.sha2(F.concat_ws("\x1f", F.lit(key), name), 512)))
        found = F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(news[i])).otherwise(news[i])
        return F.coalesce(found, F.when(word.rlike(r"^\p{Lu}(?:$|\.)"), initials), word)

    return F.array_join(F.transform(F.split(name, " "), new), " ")


def _later_mentions(text: Column, names: Column) -> Column:
    """``text`` with capitalised words that equal one of ``names(value, kind,
    surrogate)`` replaced, also before a genitive s or a hyphen."""
    words = F.array_join(F.sort_array(F.array_distinct(names["value"]), asc=False), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?=\p{Lu})(?iu:"), words, F.lit(r")(?=[sS]?(?!\p{L}))"))

    def new(word: Column) -> Column:
        same = F.filter(names, lambda n: n["value"] == F.lower(word))
        # A word that is both a given name and a surname counts as the surname.
        found = F.array_max(F.transform(same, lambda n: F.struct(n["kind"], n["surrogate"])))["surrogate"]
        return F.coalesce(F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(found)).otherwise(found), word)

    news = F.concat(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new), F.array(F.lit("")))
    return F.array_join(F.flatten(F.zip_with(F.split(text, pattern), news, lambda a, b: F.array(a, b))), "")


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``parts(kind, value)``.

    A surrogate that two values would share goes to one of them, and none may
    equal a value that occurs in the data; whoever loses tries again, until
    all are distinct.
    """
    parts = materialize(parts.distinct())
    taken = parts.select("kind", F.lower("value").alias("name"))
    waiting, settled, tries = parts, None, 0
    while tries == 0 or not waiting.isEmpty():
        offers = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(tries), key))
        offers = materialize(offers.withColumn("name", F.lower("surrogate")))
        won = offers.groupBy("kind", "name").agg(F.min_by(F.struct("value", "surrogate"), "value").alias("w"))
        won = materialize(won.join(taken, ["kind", "name"], "left_anti").select("kind", "w.value", "w.surrogate", "name"))
        settled = won if settled is None else settled.unionByName(won)
        taken = taken.unionByName(won.select("kind", "name"))
        waiting = materialize(offers.join(won, ["kind", "value"], "left_anti").select("kind", "value"))
        tries += 1
    return settled.select("kind", "value", "surrogate")


def replace_personal_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", given_names: dict[str, dict[str, str]] = GIVEN_NAMES
) -> DataFrame:
    """``(id_col, text, n_entities)``: every document with surrogates in place.

    People are found by a title before their name, or by one of ``given_names``
    before a surname.  Once a name is known, the document's other mentions of
    it are replaced too, but not counted.  Null texts stay null and count no
    entities; texts without personal data come back unchanged.  Repeated rows
    are kept, and other columns are ignored.
    """
    anything = "|".join(f"(?:{p})" for p in patterns(given_names).values())
    rows = docs.select(id_col, docs[text_col].alias("text")).withColumn("row", F.xxhash64(id_col, "text"))
    found = rows.select("row", F.posexplode(F.regexp_extract_all("text", F.lit(anything), F.lit(0))).alias("at", "entity")).distinct()
    found = materialize(found)
    entities = found.select("entity").distinct().select("entity", F.explode(entity_parts(F.col("entity"), given_names)).alias("part"))
    entities = materialize(entities.select("entity", "part.*"))
    replaced = entities.join(assign_surrogates(entities.select("kind", "value"), key), ["kind", "value"])
    replaced = replaced.groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("i", "surrogate", "kind", "value"))).alias("parts"), F.first("kind").alias("kind"))
    named = F.col("kind").contains(" ")
    new = F.when(named, _renamed(F.col("entity"), F.col("parts"), key)).otherwise(F.col("parts")[0]["surrogate"])
    names = F.when(named, F.transform("parts", lambda p: F.struct(p["value"].alias("value"), p["kind"].alias("kind"), p["surrogate"].alias("surrogate"))))
    by_row = found.join(replaced.select("entity", new.alias("new"), names.alias("names")), "entity").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "new"))).alias("news"), F.array_distinct(F.flatten(F.collect_list("names"))).alias("names")
    )
    between = F.split("text", anything)
    between = F.when(F.size("names") > 0, F.transform(between, lambda t: _later_mentions(t, F.col("names")))).otherwise(between)
    news = F.concat(F.col("news.new"), F.array(F.lit("")))
    rebuilt = F.array_join(F.flatten(F.zip_with(between, news, lambda a, b: F.array(a, b))), "")
    return rows.join(by_row, "row", "left").select(
        id_col, F.when(F.col("news").isNull(), F.col("text")).otherwise(rebuilt).alias("text"), F.coalesce(F.size("news"), F.lit(0)).alias("n_entities")
    )
