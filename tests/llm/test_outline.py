"""Tests for parsing malformed HTML. All markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftgauge.llm.outline import Outline

HTML_FRAGMENTS = [
    *"<p> </p> <li> </li> <td> <tr> <dd> <div> </div> <a> </a> <h1> <article> <form> <br>".split(),
    *"< > </ <!-- --> <script> </script> <svg/> & &# &#x &amp; ; \" ' 0 9 word é".split(),
    *(" ", "<b hidden>", "<span class=ad>", "<div>" * 60, "7" * 5_000),
]


@pytest.mark.parametrize(
    ("digits", "expected"),
    [("1" * 5_000, "\ufffd"), ("0" * 5_000 + "65", "A"), ("0" * 5_000, "\ufffd")],
    ids=["beyond Unicode", "leading zeros", "zero"],
)
def test_decodes_very_long_numeric_character_reference(digits, expected):
    outline = Outline("site", f"<p>a &#{digits}; &#66; &amp; b</p>")
    assert [text for _, text in outline.blocks] == [f"a {expected} B & b"]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_yields_normalized_blocks_with_known_nodes(fragments):
    outline = Outline("site", "".join(fragments))
    for node, text in outline.blocks:
        assert node in outline.nodes
        assert text and text == " ".join(text.split())
