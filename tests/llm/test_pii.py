import re

import regex

from marquee.llm.pii import ANY, replace_pii

# Made-up personal data.
ROWS = [
    (1, "Mail jo.lee7@mail7.example.com or JO.LEE7@MAIL7.EXAMPLE.COM, call +1 (017) 555-7713.", "a"),
    (2, "jo.lee7@mail7.example.com;jo_lee7@mail7.example.com phone +10175557713!! ip 97.51.17.173.", "b"),
    (3, "Card 4111 1111 1111 1111 and 4111111111111111, not valid: 9807915762804490.", "c"),
    (4, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" id 078-05-1120', "d"),
    (5, "Mrs. Anna Smith met Mr Smith and Dr. Anna Jones. г-жа Анна Иванова.", "e"),
    (6, "Version 1.2.3 of 2024-01-02 costs 1,234.50; see p. 12345.", "f"),
    (7, "", "g"), (8, None, "h"), (9, "x" * 300_000 + " jo.lee7@mail7.example.com", "i"),
    (6, "Version 1.2.3 of 2024-01-02 costs 1,234.50; see p. 12345.", "f"), (4, "97.51.17.173", "j"), (4, "97.51.17.173", "j"),
]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def shape(text):
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", text)))


def test_surrogates(frame):
    got = replace_pii(frame(ROWS, "doc_id long, text string, mention string"), "k")
    assert got.columns == ["doc_id", "text", "mention"]
    new = {r.mention: r.text for r in got.collect()}
    assert got.count() == len(ROWS)
    assert [new[m] for m in "fgh"] == [ROWS[5][1], "", None]

    for i, m in ((0, "a"), (2, "c")):
        assert shape(new[m]) == shape(ROWS[i][1])
    first, second = re.findall(r"\S+@[\w.]+", new["a"])
    assert second == first.upper() and first != "jo.lee7@mail7.example.com"
    same, other = re.findall(r"[\w.]+@[\w.]+", new["b"])
    assert same == first and other != first and new["i"].endswith(" " + first)
    assert re.sub(r"\D", "", new["a"].split("call")[1]) == re.search(r"\+(\d+)", new["b"])[1]
    ip = re.search(r"ip ([\d.]+)\.", new["b"])[1]
    assert ip == new["j"] != "97.51.17.173" and all(0 <= int(o) < 256 for o in ip.split("."))

    spaced, plain, invalid = re.findall(r"\d[\d ]{14,}\d", new["c"])
    assert spaced.replace(" ", "") == plain != "4" + "1" * 15
    assert luhn(plain) == 0 and luhn(invalid) == luhn("9807915762804490") != 0
    assert re.fullmatch(r'token = "[0-9a-f]{40}" id \d{3}-\d\d-\d{4}', new["d"]) and "04dbeb" not in new["d"]

    names = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr (\w+) and Dr\. (\w+) (\w+)\. г-жа ([А-я]+) ([А-я]+)\.", new["e"]).groups()
    assert names[1] == names[2] and names[0] == names[3] and names[0].endswith("na") and names[5].endswith("на")
    assert len(set(names)) == 5 and not set(names) & {"Anna", "Smith", "Jones", "Анна", "Иванова"}


def test_names_are_replaced_in_all_of_their_text(frame):
    # Made-up people.
    rows = [(1, "Smith wrote. Mr John Smith's car: Smith left, SMITH's son John too; Smithson and Jo stay. Mrs O'Neil, O'Neil."),
            (2, "Smith and John have no title here, jo@b.co."), (3, "Г-н Иванов: Иванов ушёл.")]
    new = {r.doc_id: r.text for r in replace_pii(frame(rows, "doc_id long, text string"), "k").collect()}
    smith, given, neil = re.match(r"(\w+) wrote\. Mr (\w+) .* Mrs (\w+),", new[1]).group(1, 2, 3)
    assert new[1] == (f"{smith} wrote. Mr {given} {smith}'s car: {smith} left, {smith.upper()}'s son {given} too; "
                      f"Smithson and Jo stay. Mrs {neil}, {neil}.")
    assert not {smith, given, neil} & {"Smith", "John", "O'Neil"} and new[2].startswith("Smith and John have")
    assert re.fullmatch(r"Г-н (\w+): \1 ушёл\.", new[3]) and "Иванов" not in new[3]


def test_one_person_in_capitals_and_not(frame):
    # Made-up people.
    rows = [(1, "Mr Smith"), (2, "Mr SMITH, Smith"), (3, "MR. is no title, Dr ANNA Smith"), (4, "Mrs Anna SMITH")]
    new = {r.doc_id: r.text for r in replace_pii(frame(rows, "doc_id long, text string"), "k").collect()}
    smith, anna = new[1].split()[1], new[4].split()[1]
    assert smith.istitle() and anna.istitle() and not {smith, anna} & {"Smith", "Anna"}
    assert [new[i] for i in (2, 3, 4)] == [f"Mr {smith.upper()}, {smith}", f"MR. is no title, Dr {anna.upper()} {smith}",
                                           f"Mrs {anna} {smith.upper()}"]


def test_many_entities_stay_distinct_and_repeatable(frame):
    rows = [(i, f"a{i % 10}@b.co Mr X{chr(97 + i % 26)}{chr(97 + i // 26)}", "") for i in range(600)]
    docs = frame(rows, "doc_id long, text string, value string")
    new = {r.doc_id: r.text for r in replace_pii(docs, "k").collect()}
    assert len({t.split()[2] for t in new.values()}) == 600
    assert len({t.split()[0] for t in new.values()}) == 10
    assert new == {r.doc_id: r.text for r in replace_pii(docs.repartition(5), "k").collect()}
    assert new != {r.doc_id: r.text for r in replace_pii(docs, "other").collect()}


def test_patterns_leave_numbers_of_other_kinds():
    for text in ["1234567", "12.5.2020", "3.14159", "1 000 000", "deadbeef", "@home", "a@b", "Dr. no", "2020-2021"]:
        assert not regex.search(ANY, text)


def test_empty_table(frame):
    assert replace_pii(frame([], "doc_id long, text string"), "k").collect() == []
