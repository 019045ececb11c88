"""Saved XML and JSON batches: which are readable, and what they hold."""

import json
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citepulse.functions.payloads import json_object
from citepulse.sources.tables import read_table


def document(records, tail=""):
    return f'<?xml version="1.0"?><!DOCTYPE PubmedArticleSet><PubmedArticleSet>{records}</PubmedArticleSet>{tail}'


def article(title):
    return f"<PubmedArticle><MedlineCitation><PMID>1</PMID><Article><ArticleTitle>{title}</ArticleTitle></Article></MedlineCitation></PubmedArticle>"


BOOK = "<PubmedBookArticle><BookDocument><PMID>2</PMID></BookDocument></PubmedBookArticle>"


def test_one_json_object_and_nothing_else(spark):
    texts = ['{"a": {"b": [1]}}', ' {"a": 1}\n', "{}", '{"a": 1', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}}', '[{"a": 1}]',
             "{'a': 1}", '"{}"', "null", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(json_object(F.col("t")).alias("o")).collect()
    assert [r.o is not None for r in found] == [True] * 3 + [False] * 11


def kinds(records):
    """Counts of records with a citation, a book document or neither."""
    n = Counter("article" if "MedlineCitation" in names else "book" if "BookDocument" in names else "unknown" for names in records)
    return True, n["article"], n["book"], n["unknown"]


def audited(dialect, text):
    try:
        if dialect == "json":
            held = json.loads(text)
            return kinds(value for key, value in held.items() if key != ".attrs") if isinstance(held, dict) else (False, None, None, None)
        return kinds([child.tag for child in record] for record in ET.fromstring(text) if record.tag.startswith("Pubmed"))
    except (ValueError, ET.ParseError):
        return False, None, None, None


def text_of(element):
    if isinstance(element, list):
        return element[0] if element else None
    return (element or {}).get("text", [None])[0]
