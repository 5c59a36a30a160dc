"""Tests for extracting titles and text from HTML."""

import html
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from threshmill.functions.markup import parse_html


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain \r\n text", "plain text"),
        ("<P CLASS=x>a<b>b</B>c</p>d<br/>e<span> f</span>", "abc\nd\ne f"),
        ("<td>a</td><td> &nbsp; </td><td>b\xa0 c</td>", "a\nb c"),
        ("a<nav>b<NAV>c</nav>d</nav>e", "a\ne"),
        ("a<footer>b<nav>c</nav>d", "a"),
        ("<nav><footer></nav>a</footer>b", "b"),
        ("a</nav>b<nav/>c", "a\nb"),
        ("<navy>a</navy>", "a"),
        ("<a title='>' href=\">\">a", "a"),
        ('<a b"c>d">e', 'd">e'),
        ('<a b=c="d>e">f', 'e">f'),
        ('<a ="b>c">d', 'c">d'),
        ('a<p title="never closed>b', "a"),
        ("a<p", "a"),
        ("1 < 2 <3 <", "1 < 2 <3 <"),
        ("a</", "a</"),
        ("a</>b</ p>c<?php ?>d<![CDATA[x>y]]>", "abcdy]]>"),
        ("a<!-- <p> -- > -->b<!-->c<!--->d<!-- --!>e<!-- open", "abcde"),
        ("<script>if(a<b)c('</p><nav>')</script >a", "a"),
        ("<script></scripts>a</SCRIPT>b", "b"),
        ("<script><!-- </script>a", "a"),
        ("<script><!--<script></script>a--></script>b", "b"),
        ("<script><!--><script></script>a", "a"),
        ("a<style>p>b{}<nav></style>b<style>c", "ab"),
        ("<textarea><p>&lt;</textarea><xmp><p>&lt;</xmp>", "<p><<p>&lt;"),
        ("<plaintext></plaintext>", "</plaintext>"),
        (
            "&amp;lt; &eacute &notit; &nope; &am<b>p; &#x41&#66;",
            "&lt; é ¬it; &nope; &amp; AB",
        ),
        ("&#0;&#128;&#1;&#xD800;&#" + "9" * 5000 + ";&#;", "�€\x01��&#;"),
        ("a&#10;b", "a b"),
    ],
)
def test_extracts_text(page, text):
    assert parse_html(page)[1] == text


@pytest.mark.parametrize(
    "page, title",
    [
        ("<p>none", None),
        ("<title> &nbsp;</title><title>second</title>", None),
        ("<TITLE> a\n<b>&amp;</b> </title>", "a <b>&</b>"),
        ("<!-- <title>no</title> --><nav><title>yes</title>", "yes"),
        ("<title>cut of</titl", "cut of</titl"),
    ],
)
def test_extracts_title(page, title):
    assert parse_html(page)[0] == title


@given(st.lists(st.text(st.characters(exclude_characters=" \t\n\f\r\xa0"), min_size=1)))
def test_escaped_paragraphs_round_trip(paragraphs):
    page = "".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs)
    assert parse_html(page) == (None, "\n".join(paragraphs))


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "&a", "<title>", "<script><!--"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start = time.process_time()
    parse_html(unit * 200_000)
    assert time.process_time() - start < 5
