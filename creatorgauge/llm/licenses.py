"""Licence recognition by sentences and rules (German, Manabe and Inoue, 2010), in SQL functions alone.

A text is cut into sentences, each is normalised and replaced by the identifiers of the known
licence sentences in it, and ordered rules then name the licences in that sequence. A `License:`
line is a sentence of its own, and so is each term of an SPDX expression. Rows are independent of
each other, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from creatorgauge.llm.columns import let, text_or_empty, unique_column_name
from creatorgauge.llm.license_rules import (
    EQUIVALENTS,
    LEGAL_WORDS,
    LICENSING_WORDS,
    OTHER_WORK,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    Rule,
)

# A single line break ends nothing, as notices are wrapped; a line without letters or digits does.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[^\p{L}\p{N}\n]*\n"
_SPDX_TAG = "spdx-license-identifier:"
# These are read to the end of their line, whatever stands on the lines around them.
_TAG_LINE = (
    rf"(?m){_SPDX_TAG}.*|^[^\p{{L}}\p{{N}}\n]{{0,20}}licen[cs]e[*_ ]{{0,3}}:\s*.*"
)
_NORMALISATION = (
    ("licenc", "licens"),
    (r"\+(?<=\d\+)", " or later"),
    (r"\.(?:(?<!\d\.)|(?!\d))", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)
_UNKNOWN, _PROSE = "unknown", "prose"
# The signs of an SPDX expression, their identifiers, and how a formula of usages writes them.
_OPERATORS = (
    ("(", "open", "("),
    (")", "close", ")"),
    ("and", "and", ""),
    ("or", "or", "|"),
)
# A term of an expression that names no known licence.
_UNLISTED = "unlisted"
# The usages that a formula's digits stand for. An unlisted licence may forbid anything that a known one does.
_USAGES_BY_STRICTNESS = [*USAGE_CATEGORIES[:-1], _UNKNOWN, USAGE_CATEGORIES[-1]]
# Brackets nested deeper offer no choice: all the licences in such a text apply.
_BRACKET_DEPTH = 8


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def _map_lookup(key: Column, values: Mapping[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(values)), lit(list(values.values()))), key
    )


def _match_sentences(
    sentence: Column, sentences: Mapping[str, str], unmatched: str = _UNKNOWN
) -> Column:
    """The known sentences in one, in order. There can be several, as notices omit full stops."""

    def of_normalised(text: Column) -> Column:
        places = [
            struct(
                regexp_instr(text, lit(pattern)).alias("place"), lit(name).alias("name")
            )
            for name, pattern in {OTHER_WORK: " §", **sentences}.items()
        ]
        found = sort_array(
            F.filter(array(*places), lambda listed: listed["place"] > 0)
        )["name"]
        other = array(when(text.rlike(LICENSING_WORDS), unmatched).otherwise(_PROSE))
        return let(
            found,
            lambda names: when(
                size(array_remove(names, OTHER_WORK)) > 0, names
            ).otherwise(other),
        )

    return let(
        _replace_all(trim(_replace_all(sentence, _NORMALISATION)), EQUIVALENTS),
        of_normalised,
    )


def _parse_spdx_expression(tag: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers of an SPDX tag, in brackets. An exception only adds permissions, and is left out."""
    bracketed = concat(
        lit("("), regexp_replace(tag, rf"{_SPDX_TAG}|\swith\s+[\w.-]+", " "), lit(")")
    )

    def of_term(term: Column) -> Column:
        operator = _map_lookup(term, {sign: name for sign, name, _ in _OPERATORS})
        granted = _match_sentences(
            concat(lit("licensed under "), term), sentences, _UNLISTED
        )
        return when(operator.isNull(), granted).otherwise(array(operator))

    return flatten(
        transform(regexp_extract_all(bracketed, lit(r"[()]|\w[\w.+-]*"), 0), of_term)
    )


def _extract_identifiers(
    lower_text: Column, sentences: Mapping[str, str], legal_words: str
) -> Column:
    def of_sentence(sentence: Column) -> Column:
        tagged = when(
            sentence.contains(_SPDX_TAG), _parse_spdx_expression(sentence, sentences)
        )
        return tagged.when(
            sentence.rlike(legal_words), _match_sentences(sentence, sentences)
        ).otherwise(lit([_PROSE]))

    cut = split(regexp_replace(lower_text, _TAG_LINE, "\n\n$0\n\n"), _SENTENCE_END)
    # The numbers of a list's items are cut off as sentences of their own, and must not part the items.
    worded = F.filter(cut, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    identifiers = flatten(transform(worded, of_sentence))
    return when(lower_text.rlike(legal_words), identifiers).otherwise(lit([_PROSE]))


def _apply_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """The sequence of `<identifier>`, with each rule's run rewritten as `[licence]`."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    for rule in rules:
        names = f"{PREAMBLE} {rule.sentences}".split()
        preamble, *body = (
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in names
        )
        sequence = regexp_replace(
            sequence,
            f"{preamble}((?:<open>){{0,9}}){''.join(body)}",
            f"$1[{rule.license}]",
        )
    return sequence


def _strictest_rank(formula: Column) -> Column:
    return array_max(regexp_extract_all(formula, lit(r"\d"), 0))


def _resolve_brackets(formula: Column) -> Column:
    """Replace each innermost bracket by the freest of its choices, each as strict as its strictest term."""

    def resolved(part: Column) -> Column:
        freest = array_min(transform(split(part, r"\|"), _strictest_rank))
        return when(part.rlike(r"^\([^()]*\)$"), freest).otherwise(part)

    return array_join(transform(split(formula, r"(?=\()|(?<=\))"), resolved), "")


def _classify_usage(
    sequence: Column, sentence_ids: Column, rules: Sequence[Rule]
) -> Column:
    usages = {f"[{rule.license}]": rule.usage for rule in rules} | {
        f"<{_UNLISTED}>": _UNKNOWN
    }
    signs = {
        token: str(_USAGES_BY_STRICTNESS.index(usage))
        for token, usage in usages.items()
    }
    signs |= {f"<{name}>": sign for _, name, sign in _OPERATORS}
    tokens = regexp_extract_all(sequence, lit(rf"\[.+?\]|<(?!{_PROSE}>).+?>"), 0)
    formula = array_join(transform(tokens, lambda token: _map_lookup(token, signs)), "")
    resolved = aggregate(
        F.sequence(lit(1), lit(_BRACKET_DEPTH)),
        formula,
        lambda so_far, _: when(
            so_far.contains("|"), _resolve_brackets(so_far)
        ).otherwise(so_far),
    )
    usage = get(lit(_USAGES_BY_STRICTNESS), _strictest_rank(resolved).cast("int"))
    return coalesce(usage, when(array_size(sentence_ids) > 0, _UNKNOWN), lit("none"))


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    legal_words: str = LEGAL_WORDS,
) -> DataFrame:
    """Add what each whole text says about its licence.

    `sentence_ids` lists its licence sentences in order, with `unknown` for one that speaks of
    licensing in other words. `licenses` holds the distinct licences that the rules find, by SPDX
    name where there is one. `usage` is that of the most restrictive, where of the choices in an SPDX
    expression only the freest counts. Without any licence it is `unknown` if there are licence
    sentences, as in an altered licence or a denied grant, and `none` otherwise, as for a null text.
    A reservation of all rights stays unless a licence for the work itself follows it at once. The
    time for a very long text is in proportion to its length.
    """
    found = unique_column_name(docs, "identifiers")
    identifiers = let(
        lower(text_or_empty()),
        lambda text: _extract_identifiers(text, sentences, legal_words),
    )
    return (
        docs.withColumn(found, identifiers)
        .withColumn("sentence_ids", array_remove(found, _PROSE))
        .withColumn(
            found,
            when(
                array_size("sentence_ids") > 0, _apply_rules(col(found), rules)
            ).otherwise(""),
        )
        .withColumn(
            "licenses", array_distinct(regexp_extract_all(found, lit(r"\[(.+?)\]"), 1))
        )
        .withColumn("usage", _classify_usage(col(found), col("sentence_ids"), rules))
        .drop(found)
    )
