"""Aspect term extraction for reviews in English, German, French and Spanish."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all

from starsift.functions.text import normalize_text

# Words that start a noun phrase, one line per language.
_DETERMINERS = """
    the its this these their my our
    der die das diese dieser dieses
    le la les ce cette ces
    el los las este esta su
"""

# Verbs that link an opinion to the preceding noun phrase.
_VERBS = """
    is are was were has have feels felt looks seems sounds works turned keeps arrived came broke
    ist sind war waren wirkt funktioniert kam
    est sont était semble fonctionne
    es son era fue está parece funciona llegó
"""

# Opinion adjectives that modify the following noun.
_ADJECTIVES = """
    good great excellent perfect bad poor terrible awful slow fast quick late cheap friendly rude
    gute guter gutes schlechte schlechter schlechtes schnelle schneller langsame tolle toller
    bon bonne mauvais mauvaise excellente
    buen buena mal mala excelente pésimo pésima
"""

# Stop words that can follow a determiner or an adjective but are not aspect terms.
_NON_NOUNS = """
    a about after again all also although an and as at because before but by despite during enough
    even for from here however i if in indeed instead into it just now of off on once one only or
    out over overall really she he since so still than that then they though to too until up we
    what when which while who with without yet you
    aber als auch für ich im mit oder und von wie zu
    à avec de en et mais ou pour que qui
    con para pero por y
"""


def _build_alternation(*word_lists: str) -> str:
    return rf"(?:{'|'.join(' '.join(word_lists).split())})(?!\p{{L}})"


_NOUN_PATTERN = (
    rf"(?!{_build_alternation(_DETERMINERS, _VERBS, _ADJECTIVES, _NON_NOUNS)})\p{{L}}++"
)
_AFTER_DETERMINER_PATTERN = rf"{_build_alternation(_DETERMINERS)} (?={_NOUN_PATTERN}(?: {_NOUN_PATTERN})? {_build_alternation(_VERBS)})"
_AFTER_ADJECTIVE_PATTERN = rf"{_build_alternation(_ADJECTIVES)} "
_ASPECT_PATTERN = (
    rf"(?<!\p{{L}})(?:{_AFTER_DETERMINER_PATTERN}|{_AFTER_ADJECTIVE_PATTERN})"
    rf"({_NOUN_PATTERN}(?: {_NOUN_PATTERN}(?= {_build_alternation(_VERBS)}))?)"
)


def extract_aspect_terms(text: Column) -> Column:
    """Extract distinct 1-2 word aspects, as in "the battery life is ..." or "slow delivery"."""
    return array_distinct(
        regexp_extract_all(normalize_text(text), lit(_ASPECT_PATTERN), 1)
    )
