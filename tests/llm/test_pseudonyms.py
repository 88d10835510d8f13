"""All numbers, addresses and secrets here are made up for the tests."""

import re
from datetime import date

from ledgerframe.llm.pseudonyms import pseudonymize

SECRET = "0123456789abcdef0123456789abcdef01234567"


def _sum_is_valid(digits):
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _replaced(documents, texts, key="k"):
    docs = documents([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = pseudonymize(docs, key).orderBy("doc_id").collect()
    assert all(r["found"] == "kept" for r in rows)
    return [r["text"] for r in rows]


def test_formats_are_kept_and_values_linked(documents):
    texts = ["4111111111111111", "4111-1111-1111-1111", "+1 (217) 555-0143", "203.0.113.77", "123-45-6789", "1985-04-12", "31.12.1999", "a.b@mail.example.com", f'token = "{SECRET}"']
    found = _replaced(documents, texts)
    assert all(a != b for a, b in zip(texts, found, strict=True))
    assert re.fullmatch(r"4\d{15}", found[0]) and _sum_is_valid(found[0]) and found[1].replace("-", "") == found[0]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[2])
    assert all(0 <= int(x) < 256 for x in found[3].split("."))
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4}", found[4])
    assert date.fromisoformat(found[5]) and re.fullmatch(r"\d\d\.\d\d\.\d{4}", found[6])
    assert found[7].endswith("@mail.example.com") and re.fullmatch(r'token = "[0-9a-f]{40}"', found[8])
    assert _replaced(documents, texts) == found != _replaced(documents, texts, "other key")
    assert _replaced(documents, [f"see 4111111111111111, or {texts[3]}."]) == [f"see {found[0]}, or {found[3]}."]


def test_phone_numbers_of_all_countries(documents):
    texts = ["+14155550123", "+49 30 12345678", "+33 1 23 45 67 89", "+44 20 7946 0958", "+352 27 12 34 5", "+45 22.12.34.56", "+49 (30) / 1234-5678", "+33\u00a01\u00a023\u00a045\u00a067\u00a089"]
    found = _replaced(documents, texts)
    shape = lambda t: re.sub(r"\d", "9", t)
    for text, new, code in zip(texts, found, ("+1", "+49", "+33", "+44", "+352", "+45", "+49", "+33"), strict=True):
        assert new != text and shape(new) == shape(text) and new.startswith(code)
    digits = lambda t: re.sub(r"\D", "", t)
    other = _replaced(documents, ["+1 (415) 555-0123", "+493012345678", "+44 (0)20 7946 0958"])
    assert [digits(t) for t in other[:2]] == [digits(t) for t in found[:2]]
    assert "(0)" in other[2] and digits(other[2].replace("(0)", "")) == digits(found[3])
    alone = _replaced(documents, ["203.0.113.77", "1985-04-12"])
    assert _replaced(documents, [f"Tel. {texts[1]} {a}, {texts[2]}." for a in ("203.0.113.77", "1985-04-12")]) == [f"Tel. {found[1]} {a}, {found[2]}." for a in alone]


def test_cards_of_fifteen_and_fourteen_digits(documents):
    texts = ["378282246310005", "3782 822463 10005", "3782-822463-10005", "3056 930902 5904"]
    found = _replaced(documents, texts)
    assert all(a != b and _sum_is_valid(re.sub(r"\D", "", b)) for a, b in zip(texts, found, strict=True))
    assert re.fullmatch(r"3\d{3} \d{6} \d{5}", found[1]) and found[1].replace(" ", "") == found[2].replace("-", "") == found[0]


def test_invalid_numbers_and_clean_texts_stay(documents):
    texts = [None, "", "version 4.0, section 3.", "4111111111111112", "999.1.1.1", "000-12-3456", "1985-13-12", "a @ b", "x" * 100_000 + " 7", "3782 822463 10006", "+0.12345678", "3 +1234567"]
    assert _replaced(documents, texts) == texts


def test_different_values_stay_different(documents):
    days = [f"{y}-{m:02d}-{d:02d}" for y in (1999, 2000) for m in range(1, 13) for d in range(1, 29)]
    assert len(set(_replaced(documents, days))) == len(days)
    assert len(set(_replaced(documents, [f"10.0.0.{k}" for k in range(256)]))) == 256
