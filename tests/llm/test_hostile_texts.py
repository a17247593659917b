"""Texts made to slow a scan down, and forms that are easily missed.  All
pages, names and keys are made up."""

import random
import time

import pytest

from clinlake.llm import html, pii, secrets
from clinlake.llm.spans import outside

KEY = "Zx81kQ0pLm72Tr5W"


def blocks(source):
    return ["".join(parts).strip() for _, parts in html.read(source).blocks]


@pytest.mark.parametrize("text", ["<a ", "<a '", '<a "x', "<", "<!", "<a><b", "<script>", 'a="', "<p class=\"x>"])
def test_pages_are_read_in_linear_time(text):
    start = time.process_time()
    html.read(text * (1_000_000 // len(text)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "text",
    [
        "".join(f"key{i} = key{i + 1}\n" for i in range(50_000)),
        "key=" * 250_000,
        "key:" * 250_000,
        "key" * 333_333,
        "key = " + " " * 1_000_000,
        "key='" * 200_000,
        "".join(f'key{i} = "{KEY}{i}"\n' for i in range(30_000)),
    ],
    ids=["chain", "equals", "colons", "name", "blanks", "quotes", "literals"],
)
def test_secrets_are_found_in_linear_time(text):
    start = time.process_time()
    outside(secrets.assigned_literals(text), secrets.known_forms(text))
    assert time.process_time() - start < 20


def test_spans_equal_plain_comparison():
    rng = random.Random(1)
    for _ in range(300):
        taken, spans = ([("x", a, a + rng.randint(1, 6)) for a in (rng.randint(0, 60) for _ in range(8))] for _ in range(2))
        held, wanted = [s[1:] for s in taken], []
        for span in spans:
            if all(span[2] <= a or b <= span[1] for a, b in held):
                wanted.append(span)
                held.append(span[1:])
        assert outside(spans, taken) == wanted


@pytest.mark.parametrize(
    "text",
    [
        f'credential{" " * 30}= {" " * 30}"{KEY}"',
        f'{"a_long_name_" * 20}credential = "{KEY}"',
        f"link = https://host.example/?credential={KEY}",
        f"url=x credential={KEY}==",
        f'seed = "{KEY}"\nother = seed\nclient.credential = other',
    ],
)
def test_assignments_in_any_layout(text):
    (found,) = secrets.assigned_literals(text)
    assert text[found[1] : found[2]].rstrip("=") == KEY


def test_text_of_formulas_and_broken_tags():
    assert blocks("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>") == ["so x=2 holds"]
    assert blocks("one<hr>two") == ["one", "two"]
    assert blocks('<p class="x>Hello</p><p>there</p>') == ["Hello", "there"]
    assert blocks("<p>See <button>more</button></p>") == ["See more"]


@pytest.mark.parametrize("address", ["jane AT example DOT org", "jane at\nexample dot org", "jane (at) " + "long-" * 12 + "name dot org"])
def test_model_reads_all_of_a_spelt_address(address):
    text = "filler " * 40 + address + " filler" * 40
    read = {i for start in pii._windows(text) for i in range(start, start + pii.WINDOW)}
    place = text.index(address)
    assert set(range(place, place + len(address))) <= read
