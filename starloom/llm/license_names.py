"""License names as notices word them, and where a text names the license it is under.

A notice says that something stands under a license ("licensed under the ..."), tags it
(``SPDX-License-Identifier:``) or links to it.  The version is part of the name and is
reported as it is written; a name without one is reported without one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# In the patterns below a blank is any run of punctuation and white space, and ~ an optional one.
_GAP = r"[\W_]{1,40}+"
_LICENSE = r"(?:public )?licen[sc]es?"
_VERSION = r"(?:(?: (?:version|ver|v)~|~v|[ ,(/-]{0,2})(?P<version>\d(?:\.\d+)*)(?!\w))"
_ISSUED = r"(?: as published by the free software foundation)?(?: either)?"


def _spaced(words: str) -> str:
    """The pattern with its blanks written out; those inside brackets stand for themselves."""
    parts = re.split(r"(\[[^]]*\])", words)
    return "".join(p if p.startswith("[") else p.replace(" ", _GAP).replace("~", r"[\W_]{0,40}+") for p in parts)


def _pattern(words: str) -> re.Pattern[str]:
    words = words.replace("LICENSE", _LICENSE).replace("ISSUED", _ISSUED).replace("VERSION", _VERSION)
    return re.compile(_spaced(words) + r"(?!\w)", re.IGNORECASE)


#: License by the wordings of its name.
NAMES = [(name, _pattern(words)) for name, words in [
    ("AGPL", "(?:(?:gnu )?affero (?:general LICENSE|gpl)(?: agpl)?|(?:gnu )?agpl)(?:ISSUEDVERSION)?(?: LICENSE)?"),
    ("LGPL", "(?:(?:gnu )?(?:lesser|library) (?:general LICENSE|gpl)(?: lgpl)?|(?:gnu )?lgpl)(?:ISSUEDVERSION)?(?: LICENSE)?"),
    ("GPL", "(?:(?:gnu )?general LICENSE(?: gpl)?|(?:gnu )?gpl)(?:ISSUEDVERSION)?(?: LICENSE)?"),
    ("GFDL", "(?:(?:gnu )?free documentation LICENSE(?: gfdl)?|(?:gnu )?gfdl|gnu fdl)(?:VERSION)?"),
    ("Apache", "apache(?: software)? LICENSE(?:VERSION)?"),
    ("Apache", "(?:apache(?: software)?|asl)VERSION(?: LICENSE)?"),
    ("MIT", "(?:mit(?: x11| expat)?|expat|x11)(?: LICENSE)?"),
    ("0BSD", "(?:0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause)(?: LICENSE)?"),
    ("BSD-2-Clause", "(?:(?:(?:two|2) clause|simplified|freebsd) bsd|bsd (?:two|2) clause)(?: simplified)?(?: LICENSE)?"),
    ("BSD-3-Clause", "(?:(?:(?:three|3) clause|new|revised|modified) bsd|bsd (?:three|3) clause)(?: new| revised)?(?: LICENSE)?"),
    ("BSD-4-Clause", "(?:(?:(?:four|4) clause|original) bsd|bsd (?:four|4) clause)(?: LICENSE)?"),
    ("BSD", "bsd(?: style)?(?: LICENSE)?"),
    ("CC0", "(?:creative commons |cc )?(?:cc0|cc zero)(?:VERSION)?(?: universal)?(?: LICENSE)?"),
    ("CC-BY", "(?:creative commons|cc|creativecommons org licenses) (?:attribution|by)(?P<nc> (?:non~commercial|nc))?(?P<sa> (?:share~alike|sa))?(?P<nd> (?:no~deriv\\w*|nd))?(?: LICENSE)?(?:VERSION)?(?: international| unported| generic)?(?: LICENSE)?"),
    ("MPL", "(?:mozilla LICENSE(?: mpl)?|mpl)(?:VERSION)?"),
    ("EPL", "(?:eclipse LICENSE(?: epl)?|epl)(?:VERSION)?"),
    ("EUPL", "(?:european union LICENSE(?: eupl)?|eupl)(?:VERSION)?"),
    ("CDDL", "(?:common development and distribution LICENSE(?: cddl)?|cddl)(?:VERSION)?"),
    ("Artistic", "(?:perl )?artistic LICENSE(?:VERSION)?"),
    ("BSL", "boost(?: software)? LICENSE(?:VERSION)?"),
    ("OFL", "(?:sil )?(?:open font LICENSE(?: ofl)?|ofl)(?:VERSION)?"),
    ("ODbL", "(?:open database LICENSE(?: odbl)?|odbl)(?:VERSION)?"),
    ("BlueOak", "blue oak(?: model)? LICENSE(?:VERSION)?"),
    ("PSF", "(?:python software foundation|psf) LICENSE(?:VERSION)?"),
    ("ISC", "isc(?: LICENSE)?"),
    ("Zlib", "zlib(?: libpng)?(?: LICENSE)?"),
    ("Unlicense", "(?:the )?unlicen[sc]e"),
    ("WTFPL", "(?:wtfpl|do what the fuck you want to LICENSE)"),
]]
#: Every notice holds one of these words.
SIGNS = ("under", "identifier", "license", "licence", "licenses")
_SIGN = re.compile(r"\bunder\b|\bSPDX-License-Identifier:|\blicen[sc]e[ \t]*::?(?=[ \t])|\bcreativecommons\.org/(?=licenses/)", re.IGNORECASE)
_BEFORE = re.compile(_spaced(
    r"(?:\b(?:(?:this|the|all|our) \w+|it) (?:is|are) )?(?:\b(?:dual|also|made|hereby|now) )?"
    r"\b(?:licen[sc]ed|released|(?:re)?distributed|available|published|provided|offered|shared|covered|issued|(?:re)?distribute (?:it|them)(?: and or modify (?:it|them))?|modify (?:it|them)) $"
), re.IGNORECASE)
_FILL = re.compile(_spaced(r" (?:(?:the|a|an|either|both|terms|conditions|and|or|of|your|choice|osi approved|version \d(?:\.\d+)*|any later version|later) ){0,10}+"), re.IGNORECASE)
_STATED = re.compile(r"(\d(?:\.\d+)*)")
_NEXT = re.compile(r"(?:[ \t\n,/&(]|\b(?:and|or|the|either)\b){1,20}+", re.IGNORECASE)
_TAG = re.compile(r"[ \t(]*+(?:(?:AND|OR)[ \t(]++)?(?P<id>[A-Za-z0-9][A-Za-z0-9.:+-]*+)(?:[ \t)]++WITH[ \t]++[A-Za-z0-9.-]++)?[ \t)]*+(?=(?P<more>(?:AND|OR)\b)?)", re.IGNORECASE)


def license_at(text: str, at: int, version: str | None = None) -> tuple[str, int] | None:
    """The license named at this place, and where its name ends; the longest wording counts.

    ``version`` is one that the notice states before the name.
    """
    best = None
    for name, pattern in NAMES:
        found = pattern.match(text, at)
        if found and (best is None or found.end() > best[1]):
            parts = found.groupdict()
            number = parts.get("version") or version
            name += "".join(f"-{p.upper()}" for p in ("nc", "nd", "sa") if parts.get(p))
            if number and "version" in parts:
                name += f"-{number}" if "." in number else f"-{number}.0"
            best = name, found.end()
    return best


def _as_usual(tag: str) -> str:
    """The identifier with its name in the usual letter case; identifiers do not depend on case."""
    known = next((name for name, _ in NAMES if tag.lower().startswith(name.lower())), "")
    return tag.upper() if known == "CC-BY" else known + tag[len(known) :]


def notices(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, license)`` of every license that a notice names, in order."""
    free = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < free:
            continue
        start, at = sign.span()
        if sign.group().lower().startswith("spdx"):
            while tag := _TAG.match(text, at):
                yield tag.start("id") if free > start else start, tag.end("id"), _as_usual(tag["id"])
                free = at = tag.end()
                if not tag["more"]:
                    break
            continue
        if sign.group().lower().startswith("creative"):
            at = start
            version = None
        else:
            fill = _FILL.match(text, at)
            if not fill:
                continue
            if sign.group().lower() == "under":
                before = _BEFORE.search(text, max(0, start - 120), start)
                if not before and "terms" not in fill.group().lower():
                    continue
                start = before.start() if before else start
            at = fill.end()
            version = (stated := _STATED.search(fill.group())) and stated[1]
        while found := license_at(text, at, version):
            yield start, found[1], found[0]
            free = found[1]
            following = _NEXT.match(text, free)
            if not following:
                break
            start = at = following.end()
