"""Personal data against the plain patterns. All addresses, numbers and texts are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wardlake.llm.personal_data import contact_details, find_personal_data, revealing_terms

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes_luhn(digits):
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (k % 2 + 1)
        total += value // 10 + value % 10
    return total % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


PIECES = ["a", "é", "_", "@", ".", "x.y", "@b.c", "+", "-", " ", "1", "0", "255", "256", "4111 1111 1111 1111",
          "4111111111111111", "10.0.0.1", "+49 (30) 1234-567", "\n", "٣", "(", "%"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_contact_details_equal_the_plain_patterns(text):
    assert contact_details(text) == _plain(text)


def test_very_long_texts_take_no_backtracking():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "a@" * 500_000, "+1" + " " * 1_000_000):
        contact_details(text)
    assert contact_details("x" * 100_000 + "@mail.example " + "0" * 5000 + "1.2.3.4")[0] == ("email", 0, 100_013)


def test_terms_that_stand_with_one_address_only_are_marked(spark):
    words = [f"word{i}" for i in range(50)]
    rows = [(i, " ".join(words[(i * 7 + k * k) % 50] for k in range(12))) for i in range(400)]
    rows += [(1000 + i, f"{words[i]} write to Zacharias, q@mail.example {words[i + 9]} soon") for i in range(8)]
    rows += [(2000, "Zacharias was here"), (2001, None), (2002, ""), (2000, "Zacharias was here")]
    # Copies of one text are no evidence, however many there are.
    rows += [(3000 + i, "unique words beside r@mail.example only") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as text_hash")
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "text_hash", "personal_data"] and found.count() == len(rows)
    result = {r.doc_id: r for r in found.collect()}
    assert [tuple(s) for s in result[2000].personal_data.spans] == [("term", 0, 9)]
    assert result[2000].personal_data.clean == "[word] was here"  # also without the address
    assert result[1000].personal_data.clean == "word0   [word], [email] word9 "
    assert result[3000].personal_data.clean == "unique words beside [email] only"
    assert result[2001].personal_data.clean is None and result[2002].personal_data.clean == ""
    assert all(not result[i].personal_data.spans for i in range(400))
    assert {round(r.disclosure, 6) for r in revealing_terms(docs).filter("disclosure > 0.95").collect()} == {1.0}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).collect() == []
