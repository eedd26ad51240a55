import re

from pyspark.sql import functions as F

from cumulus.llm import surrogates

# All people, numbers and addresses here are made up for the test.
TEXTS = {
    1: "Write to Mr. John Smith, +1 (017) 555-7713, or jo.smith@mail7.example.com.",
    2: "Mr. Smith asked Frau Anna Smith; card 4111111111111111 from 10.20.30.40",
    3: "Госпожа Анна Иванова и господин Иванов, 9807915762804490",
    4: "jo.smith@mail7.example.com",
    5: "Nothing private: 12 apples, version 1.2.3, $1$2 \\1.",
    6: None,
    7: "",
    8: "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" twice 10.20.30.40 10.20.30.40",
    9: "MR. SMITH is not found, Mr. SMITH is",
}


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_surrogates_keep_form_and_identity(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").withColumn("row", F.lit("clash"))
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert {i: r.n_entities for i, r in got.items()} == {1: 3, 2: 4, 3: 3, 4: 1, 5: 0, 6: 0, 7: 0, 8: 3, 9: 1}
    text = {i: r.text for i, r in got.items()}
    assert [text[i] for i in (5, 6, 7)] == [TEXTS[i] for i in (5, 6, 7)]
    everything = " ".join(filter(None, text.values()))
    for secret in ("John", " Smith", "555-7713", "jo.smith", "4111111111111111", "10.20.30.40", "Иванов", "04dbebab"):
        assert secret not in everything
    first = re.fullmatch(r"Write to Mr\. (\w+rik) (\w+mer), \+1 \(\d{3}\) \d{3}-\d{4}, or ([a-z]{2}\.[a-z]{5}@[a-z]{4}\d\.[a-z]{7}\.com)\.", text[1])
    second = re.fullmatch(r"Mr\. (\w+) asked Frau (\w+lia) (\w+); card (\d{16}) from ([\d.]+)", text[2])
    assert first and second and first[2] == second[1] == second[3]
    assert luhn("4111111111111111") and luhn(second[4])
    assert text[4] == first[3] and text[8].count(second[5]) == 2
    assert text[9].endswith(f"Mr. {first[2].upper()} is")
    assert re.match(r'token = "[0-9a-f]{40}" twice', text[8])
    third = re.fullmatch(r"Госпожа (\w+лия) (\w+ченко) и господин (\w+ченко), \d{16}", text[3])
    assert third and third[2] != third[3]


def test_later_mentions_of_a_name_are_replaced(spark):
    # Made-up people.
    rows = [(1, "Smith? Mr. John Smith's car came. Smith said: John, SMITH, Smith's and Smiths; Smithson and a smith."), (2, "Smith alone"), (3, "Mr. A Smith. A man")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    john, smith = re.search(r"Mr\. (\w+) (\w+)'s car", got[1]).groups()
    assert got[1] == f"{smith}? Mr. {john} {smith}'s car came. {smith} said: {john}, {smith.upper()}, {smith}'s and {smith}s; Smithson and a smith."
    assert {john, smith}.isdisjoint({"John", "Smith"})
    assert got[2] == "Smith alone" and got[3].endswith(f" {smith}. A man")


# Made-up numbers in the forms of several countries.
PHONES = [
    "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+49 30 1234567", "+4917112345678", "030 1234567",
    "(030) 123456", "0171/1234567", "0171 123 45 67", "+34 612 345 678", "612 345 678", "612 34 56 78", "91 123 45 67", "+15551234567", "+1 (017) 555-7713",
    "+44 20 7946 0958", "555-123-4567",
]
PLAIN = [
    "2023-01-15", "15.01.2023 12:30", "01/02/2023", "01.02.2023 12", "01 02 2023", "1234567", "612345678", "1 712 345 678", "612.345.678", "1,234,567.89",
    "0.0612345678", "+5", "+12.5", "2019-2023", "ISBN 0306406152", "978-0306406157", "10:30", "1234567890", "3.14159265", "00012345",
]


def test_phone_numbers_of_several_countries(spark):
    texts = [f"a {p}, b" for p in [*PHONES, *PLAIN]] + ["Tel. 612345678, b", "+49 30 1234567 10.20.30.40"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    form = lambda text: re.sub(r"\d", "9", text)
    kept = [t for i, t in enumerate(texts) if got[i].text == t]
    assert kept == [f"a {p}, b" for p in PLAIN]
    assert all(form(got[i].text) == form(t) and got[i].n_entities == 1 for i, t in enumerate(texts[:-1]) if t not in kept)
    assert got[len(texts) - 1].n_entities == 2
    assert got[PHONES.index("+15551234567")].text.startswith("a +1") and got[0].text.startswith("a 0")


def test_colliding_surrogates_are_told_apart(spark):
    # So many names that most would share a short surrogate at first.
    parts = spark.range(900).selectExpr("'latin surname' AS kind", "concat('n', id) AS value").union(
        spark.createDataFrame([("latin surname", "babamer")], "kind string, value string")
    )
    got = surrogates.assign_surrogates(parts, "k").collect()
    names = {r.surrogate for r in got}
    assert len(got) == len(names) == len({r.value for r in got}) == 901 and "Babamer" not in names


def test_other_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a 10.20.30.40"), (1, "a 10.20.30.40"), (None, "b")], "doc_id long, text string")
    one, two = (sorted(map(str, surrogates.replace_personal_data(docs, k).collect())) for k in ("k", "l"))
    assert len(one) == 3 and one != two
    assert surrogates.replace_personal_data(docs.limit(0), "k").count() == 0


# Made-up people, written {like this}, among words that aren't names.
PEOPLE = [
    "Yesterday {John} {Miller} met {Maria} {Jones} in Boston.",
    "{Sarah} {O'Connor} and {Michael} {B}. {Turner} signed for Apache Software.",
    "The report by {David} {Chen} was read on Monday. {Chen} agreed.",
    "Dr. {Emily} {Watson-Hughes} works at King College; {Watson-Hughes} moved.",
    "Mr. {J}. {Hargrove} called, and Herr von {Braunfels} answered.",
    "{Xiomara} {Castellanos} wrote to {Priya} {Raman}.",
    "Hier {Jean-Luc} {Moreau} a parlé avec {Sophie} {de} {Villers}.",
    "Selon {Hélène} {Girard}, la France gagne.",
    "Gestern hat {Thomas} {Bergmann} das Haus mit {Sabine} {Vogel} verkauft.",
    "{Karl} {Lindner} sagte, {Lindner} und {Vogel} kommen.",
    "Ayer {José} {García} {López} habló con {Lucía} {Fernández}.",
    "Вчера {Иван} {Петрович} {Соколов} и {Ольга} {Белова} приехали.",
    "{Jaromir} {Novak} won in Prague.",
]
PLAIN_TEXTS = [
    "John Street is near Mary Park, and San Jose is far.",
    "In James Bay the Apache License applies.",
    "The King James Version of Santa Maria Island, by law.",
    "Johnson Mary's lamb; Peterborough Cathedral; Annapolis Harbor.",
    "Will Smithers come? Mark My Words. Rose Garden, May Day, Grace Period.",
    "Der Hans im Glück und die Anna lesen Bücher.",
]


def test_names_without_a_title(spark):
    texts = [re.sub("[{}]", "", t) for t in PEOPLE] + PLAIN_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    words = lambda text: re.findall(r"[\w'’-]+", text)
    names = [(i, w) for i, t in enumerate(PEOPLE) for w in re.findall("{(.+?)}", t) if w != "de"]
    stayed = [(i, w) for i, w in names if w in words(got[i])]
    others = [(i, w) for i, t in enumerate(PEOPLE) for w in words(re.sub("{.+?}", "", t))] + [(len(PEOPLE) + i, w) for i, t in enumerate(PLAIN_TEXTS) for w in words(t)]
    changed = [(i, w) for i, w in others if w not in words(got[i])]
    # Given names outside the list, and a surname alone in its document, stay.
    assert {w for _, w in stayed} == {"Xiomara", "Castellanos", "Priya", "Raman", "Vogel", "Jaromir", "Novak"}
    assert len(stayed) == 7 and len(names) == 48
    # Places named after a person are told apart only by the words listed for them.
    assert {w for _, w in changed} == {"James", "Bay", "Version"}
    more = {"cs": {"m": "Jaromir"}, "hi": {"f": "Priya"}}
    known = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k", given_names=surrogates.GIVEN_NAMES | more).collect()}
    assert not {"Jaromir", "Novak", "Priya", "Raman"} & {w for text in known.values() for w in words(text)}
