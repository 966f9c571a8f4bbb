"""Personal data in long and unusual texts, and base rules against plain patterns. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from kirana.llm import pii


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> set[tuple[int, int, int]]:
    found = {(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)}
    found |= {(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) < 256 for n in m[0].split("."))}
    cards = ((m.span(), re.sub("[ -]", "", m[0])) for m in re.finditer("[0-9]([ -]?[0-9])+", text))
    found |= {(2, *span) for span, digits in cards if 12 <= len(digits) <= 19 and luhn(digits)}
    return found | {(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15}


def test_base_spans_of_all_kinds_equal_plain_patterns():
    rng = random.Random(2)
    pieces = ["+1 (555) 010-2233", "10.0.0.1", "4111 1111 1111 1111", "ann@mail.example.com", "@", ".", "7", "12", " ", "-", "+", "a", "(", "300.1"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert set(pii.base_spans(text)) == plain_spans(text), text


def test_report_counts_the_base_spans_of_each_kind(spark, tmp_path):
    email, ip, card, phone = "ann@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-2233"
    texts = [None, "nothing", email, ip, card, phone, f"{ip}, {ip}, {ip}", f"{phone}; {phone}; {card}; {email}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pii.personal_data_report(spark, str(tmp_path)).collect()}
    assert counts == {0: (0, 0, 0, 0), 1: (0, 0, 0, 0), 2: (1, 0, 0, 0), 3: (0, 1, 0, 0), 4: (0, 0, 1, 0), 5: (0, 0, 0, 1),
                      6: (0, 3, 0, 0), 7: (1, 0, 1, 2)}


def test_long_runs_of_digits_are_no_address_and_no_error():
    assert pii.base_spans("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]
    assert pii.base_spans("9" * 5000 + ".1.1.1") == []


def test_a_long_text_full_of_personal_data_takes_seconds():
    text = "write to ann.b@mail.example.com or 555-010-2233, +1 (555) 010-2233, host 10.1.2.3; " * 25_000  # 2 MB
    started = time.monotonic()
    assert len(pii.candidate_spans(text)) >= 75_000
    assert time.monotonic() - started < 20


def test_unsure_spans_go_with_those_they_look_like():
    def pattern(votes: tuple[int, int, int], span: str) -> int:
        shape, named, alone = votes
        return (((4 * 2 * 3 + shape) * 3 + named) * 3 + alone) * pii.LOOKS + pii.look(span)

    key, word = "q7Zp4x9TnB2mK8vLw3Rd", "aaaaaaaa"  # made up for the test
    counts = {pattern((2, 2, 2), key): 500, pattern((0, 1, 0), word): 500, pattern((2, 1, 0), key): 20, pattern((2, 1, 0), word): 20}
    accepted = pii.accepted_patterns(counts)
    assert pattern((2, 2, 2), key) in accepted and pattern((0, 1, 0), word) not in accepted
    assert pii.accepted_patterns({}) == []
    assert len({pii.look(s) for s in (key, word, "555-010-2233", "a" * 30)}) == 4 and pii.look("9876543210" * 9) < pii.LOOKS
