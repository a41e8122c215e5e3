"""Licence sentence patterns, and the rules that map sequences of matches to licences.

Sentence patterns are Java regular expressions matched against normalised text: lower case, American
spelling of "license", single spaces, and no punctuation except the dot in a version number. Every
licence grant phrase is replaced with the marker §, unless the sentence negates it.
"""

from __future__ import annotations

from typing import NamedTuple

# Keyword prefilter: a sentence with none of these is ordinary prose. Every pattern below implies one of them.
LEGAL_WORDS = (
    "licen[cs]|copyright|©|rights|redistribut|permission|warrant|liable|endorse|advertising"
    r"|domain|commons|gpl|\b(?:cc|mit|bsd|isc|mpl|apache)[0-9]?\b"
)
# A sentence that contains one of these but matches no pattern is reported as unknown.
LICENSING_WORDS = (
    r"§|\blicense[ds]?\b|\bredistribut|\bwarrant(?:y|ies)\b|\bpermission is\b"
)

_GRANTING = (
    r"(?:(?:(?:re)?licensed|released|distributed|published|available|provided|modify it) under"
    r"|(?:subject to|governed by)(?=.{0,80}(?:license|gpl|cc by))"
    r"|(?:released into|dedicated to|placed in|is in|are in)(?= the public domain)|^license)\b"
)
_AUXILIARY = "(?:is|are|was|were|has|have|remains?|may|can|shall|must|will)"
# A negation's scope ends at the next auxiliary verb or contrast word, which starts a new clause.
_SAME_CLAUSE = (
    rf"(?: (?!(?:{_AUXILIARY}|but|except|unless|however|instead)\b)\S+){{0,10}}?"
)
_NEGATED_VERB = (
    r"(?:not(?<!if not)(?<!where not)(?! only| for )|cannot|never|no longer|neither|nor|\w{1,6}n t)"
    f"(?: {_AUXILIARY})?"
)
_NEGATED_SUBJECT = (
    rf"(?:no(?! warrant)|none|nothing|neither){_SAME_CLAUSE} {_AUXILIARY}"
)
_WORK = "(?:work|software|program|code|source|file|project|library|package|document|text|article|content|page|site)"
_THE_WORK_IS = rf"(?:use of )?(?:it|this|(?:this|the)(?: {_WORK}){{1,3}}) {_AUXILIARY} (?:\S+ ){{0,9}}?"

# Replacements for equivalent phrases, applied in order. A grant for the whole work, rather than a part, becomes ¶§.
EQUIVALENTS = (
    (
        rf"\b(?:{_NEGATED_VERB}|{_NEGATED_SUBJECT}){_SAME_CLAUSE} {_GRANTING}",
        "without license",
    ),
    (rf"\b{_GRANTING}", "§"),
    (rf"((?:^|reserved )(?:{_THE_WORK_IS}|dual )?)§", "$1¶§"),
)

# The licence name must be the object of the grant. Only these words, or other licence names, may precede it.
_LEADING_WORDS = """the a an its terms conditions provisions of and or either both your choice at option following
    open source free software permissive standard version license licenses gnu general public only any later
    mit expat isc bsd clause new simplified apache mozilla mpl affero lesser library gpl lgpl agpl
    creative commons cc cc0 by nc sa nd attribution international"""
_GRANT_PREFIX = (
    rf"§ (?:(?:{'|'.join(_LEADING_WORDS.split())}|\w{{0,5}}\d(?:\.\d)?) ){{0,24}}?"
)
# MIT and ISC are also institutions, so they only match as licences at the end of a phrase.
_NAME_END_LOOKAHEAD = r"(?=$| (?:open source |software |x11 |expat )?(?:licenses?|terms|or|and|see|copyright)\b)"
_GPL = r"(?:(?<!lesser )(?<!library )(?<!affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_VERSION = r"(?: ?v? ?|\D{0,70} version )"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"

SENTENCE_PATTERNS = {
    "all_rights_reserved": r"\ball rights reserved\b",
    "public_domain": "§ the public domain",
    # Titles of full licence texts.
    "apache_2_title": r"apache license version 2\.0 january 2004",
    "mpl_2_title": r"^mozilla public license version 2\.0(?: 1)?$",
    "gpl_2_title": r"gnu general public license version 2 june 1991",
    "gpl_3_title": r"gnu general public license version 3 29 june 2007",
    "lgpl_2_1_title": r"gnu lesser general public license version 2\.1 february 1999",
    "lgpl_3_title": r"gnu lesser general public license version 3 29 june 2007",
    "agpl_3_title": r"gnu affero general public license version 3 19 november 2007",
    # Sentences from the MIT, ISC and BSD licence texts.
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice.{0,40} shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "as_is": r"software is provided .{0,80}\bas is\b.{0,60}warrant",
    "no_liability": r"in no event (?:shall|will) .{1,120} be (?:held )?liable",
    # Sentences that accompany the Apache and GNU notices.
    "obtain_copy": r"you (?:may obtain|should have received) a copy of the .{0,40}license",
    "see_license": r"see the .{0,40}license for (?:the specific language|more details)",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "gnu_no_warranty": r"in the hope that it will be useful but without any warranty",
    # Sentences that name a licence.
    "under_mit": _GRANT_PREFIX + "(?:mit|expat)" + _NAME_END_LOOKAHEAD,
    "under_mit_0": _GRANT_PREFIX + r"mit (?:0|no attribution)\b",
    "under_isc": _GRANT_PREFIX + "isc" + _NAME_END_LOOKAHEAD,
    "under_bsd_2": _GRANT_PREFIX + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "under_bsd_3": _GRANT_PREFIX + r"(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "under_apache_2": _GRANT_PREFIX
    + r"apache(?: software)?(?: license)?"
    + _VERSION
    + r"2\b",
    "under_mpl_2": _GRANT_PREFIX
    + r"(?:mozilla public license|mpl)"
    + _VERSION
    + r"2\b",
    "under_agpl_3": _GRANT_PREFIX
    + r"(?:affero general public license|agpl)"
    + _VERSION
    + r"3\b",
    "under_lgpl_2_1": _GRANT_PREFIX + _LGPL + _VERSION + r"2\.1\b",
    "under_lgpl_3": _GRANT_PREFIX + _LGPL + _VERSION + r"3\b",
    "under_gpl_2": _GRANT_PREFIX + _GPL + _VERSION + r"2\b",
    "under_gpl_3": _GRANT_PREFIX + _GPL + _VERSION + r"3\b",
    "under_gpl": _GRANT_PREFIX + _GPL + rf"\b(?!{_VERSION}\d)",
    "or_later": r"(?:public license|gpl).{0,120}\bor (?:at your option )?(?:any )?later\b",
    "under_cc0": _GRANT_PREFIX + r"(?:cc0|creative commons zero)\b",
    "under_cc_by": _GRANT_PREFIX + _CC_BY + rf"\b(?!{_NC}|{_SA}|{_ND})",
    "under_cc_by_sa": _GRANT_PREFIX + _CC_BY + _SA,
    "under_cc_by_nd": _GRANT_PREFIX + _CC_BY + _ND,
    "under_cc_by_nc": _GRANT_PREFIX + _CC_BY + _NC + rf"\b(?!{_SA}|{_ND})",
    "under_cc_by_nc_sa": _GRANT_PREFIX + _CC_BY + _NC + _SA,
    "under_cc_by_nc_nd": _GRANT_PREFIX + _CC_BY + _NC + _ND,
    "cc_version_3": _CC_BY + r"\D{0,40} v?3\.0\b",
    "cc_version_4": _CC_BY + r"\D{0,40} v?4\.0\b",
}

# Licence usage categories, from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence matching rule. `sentences` lists consecutive sentence IDs; a trailing `?` marks one as optional."""

    license: str
    usage: str
    sentences: str


_GNU = (
    Rule("AGPL-3.0", "copyleft", "under_agpl_3"),
    Rule("GPL-3.0", "copyleft", "under_gpl_3"),
    Rule("GPL-2.0", "copyleft", "under_gpl_2"),
    Rule("LGPL-3.0", "weak_copyleft", "under_lgpl_3"),
    Rule("LGPL-2.1", "weak_copyleft", "under_lgpl_2_1"),
)
_CREATIVE_COMMONS = (
    Rule("CC-BY", "permissive", "under_cc_by"),
    Rule("CC-BY-SA", "copyleft", "under_cc_by_sa"),
    Rule("CC-BY-ND", "restricted", "under_cc_by_nd"),
    Rule("CC-BY-NC", "restricted", "under_cc_by_nc"),
    Rule("CC-BY-NC-SA", "restricted", "under_cc_by_nc_sa"),
    Rule("CC-BY-NC-ND", "restricted", "under_cc_by_nc_nd"),
)


def _build_rule_variants(
    rules: tuple[Rule, ...], suffix: str, sentence_id: str = ""
) -> list[Rule]:
    return [
        Rule(rule.license + suffix, rule.usage, f"{rule.sentences} {sentence_id}")
        for rule in rules
    ]


# A rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is"),
    Rule("MIT", "permissive", "mit_grant mit_notice as_is no_liability?"),
    Rule("MIT-0", "permissive", "mit_grant as_is no_liability?"),
    Rule("ISC", "permissive", "isc_grant as_is no_liability?"),
    Rule("MIT", "permissive", "under_mit"),
    Rule("MIT-0", "permissive", "under_mit_0"),
    Rule("ISC", "permissive", "under_isc"),
    Rule("BSD-2-Clause", "permissive", "under_bsd_2"),
    Rule("BSD-3-Clause", "permissive", "under_bsd_3"),
    Rule(
        "Apache-2.0",
        "permissive",
        "under_apache_2 obtain_copy? apache_as_is? see_license?",
    ),
    Rule("MPL-2.0", "weak_copyleft", "under_mpl_2"),
    *_build_rule_variants(_GNU, "-or-later", "or_later"),
    *_build_rule_variants(_GNU, "-only"),
    Rule("Apache-2.0", "permissive", "apache_2_title"),
    Rule("MPL-2.0", "weak_copyleft", "mpl_2_title"),
    *(
        Rule(f"{name}-only", usage, f"{sentence_id.removeprefix('under_')}_title")
        for name, usage, sentence_id in _GNU
    ),
    Rule("GPL-1.0-or-later", "copyleft", "under_gpl"),
    *_build_rule_variants(_CREATIVE_COMMONS, "-4.0", "cc_version_4"),
    *_build_rule_variants(_CREATIVE_COMMONS, "-3.0", "cc_version_3"),
    *_CREATIVE_COMMONS,
    Rule("CC0-1.0", "public_domain", "under_cc0"),
    Rule("Public-Domain", "public_domain", "public_domain"),
    Rule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
# Notices often say "all rights reserved" just before a grant. This is treated as part of the licence that follows,
# unless they are separated by `OTHER_WORK`, which precedes a grant for something other than the work itself.
PREAMBLE = "all_rights_reserved?"
OTHER_WORK = "other_work"
