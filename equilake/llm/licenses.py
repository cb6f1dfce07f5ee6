"""Licence notices found in whole texts by ordered signature rules.

Each licence is known by a pattern of its names; notice forms turn these into a few hundred
rules. A text is only scanned if a keyword occurs in it, and a rule is only tried where one
of its leading words stands; for a bare name these are all words that may open it. Where detections overlap, the one that contains the others is
kept, and of two over the same words the one whose rule comes first.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences by label, most specific first: a pattern over lower-case words parted by single spaces.
LICENSES = {
    "cc-by-nc-sa": "(cc|creative commons) (by|attribution) (nc|non ?commercial) (sa|share ?alike)( [1-4] 0)?",
    "cc-by-nc-nd": "(cc|creative commons) (by|attribution) (nc|non ?commercial) (nd|no ?deriv(ative)?s)( [1-4] 0)?",
    "cc-by-nc": "(cc|creative commons) (by|attribution) (nc|non ?commercial)( [1-4] 0)?",
    "cc-by-sa": "(cc|creative commons) (by|attribution) (sa|share ?alike)( [1-4] 0)?",
    "cc-by-nd": "(cc|creative commons) (by|attribution) (nd|no ?deriv(ative)?s)( [1-4] 0)?",
    "cc-by": "(cc|creative commons) (by|attribution)( [1-4] 0)?",
    "cc0": "(cc0|cc zero|creative commons zero)( 1 0)?( universal)?",
    "agpl-3": "(gnu )?(agpl|affero general public license)( version)? ?v?3( 0)?",
    "lgpl-3": "(gnu )?(lgpl|lesser general public license)( version)? ?v?3( 0)?",
    "lgpl-2.1": "(gnu )?(lgpl|lesser general public license)( version)? ?v?2( 1)?",
    "gpl-3": "(gnu )?(gpl|general public license)( version)? ?v?3( 0)?",
    "gpl-2": "(gnu )?(gpl|general public license)( version)? ?v?2( 0)?",
    "gpl": "(gnu gpl|gnu general public license)",
    "apache-2": "apache( software)?( license)?( version)? ?v?2( 0)?",
    "apache-1.1": "apache( software)?( license)?( version)? 1 1",
    "mpl-2": "(mpl|mozilla public license)( version)? ?v?2( 0)?",
    "epl-2": "(epl|eclipse public license)( version)? ?v?2( 0)?",
    "epl-1": "(epl|eclipse public license)( version)? ?v?1( 0)?",
    "eupl-1.2": "(eupl|european union public license)( version)? ?v?1 2",
    "cddl-1": "(cddl|common development and distribution license)( version)?( 1 [01])?",
    "bsd-4": "(4|four) clause bsd|bsd (4|four) clause|original bsd",
    "bsd-3": "(3|three) clause bsd|bsd (3|three) clause|new bsd|modified bsd|revised bsd",
    "bsd-2": "(2|two) clause bsd|bsd (2|two) clause|simplified bsd|freebsd",
    "0bsd": "0bsd|zero clause bsd",
    "bsd": "bsd",
    "mit-0": "mit 0|mit no attribution",
    "mit": "mit|expat",
    "isc": "isc",
    "zlib": "zlib",
    "bsl-1": "boost software( license)?( version)?( 1 0)?",
    "artistic-2": "artistic( license)?( version)? 2( 0)?",
    "ofl-1.1": "(sil )?open font license( version)?( 1 1)?",
    "odbl-1": "(odbl|open database license)( v?1 0)?",
    "odc-by-1": "(odc by|open data commons attribution)( license)?( v?1 0)?",
    "psf-2": "python software foundation( license)?( version)?( 2)?",
    "postgresql": "postgresql",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl|do what the fuck you want to public license",
    "ms-pl": "ms pl|microsoft public license",
    "llama-2": "llama 2 community",
    "openrail": "(big ?science |creativeml )?open ?rail( m)?",
}
#: Names that often mean something else. By themselves they only count with "license" after them.
COMMON = "mit|mit 0|expat|bsd|(?:new|original|modified|revised) bsd|freebsd|isc|zlib|postgresql|epl v?[12](?: 0)?|python software foundation(?: 2)?|llama 2 community|open ?rail"
#: Notice forms: leading words, pattern around a licence's names, and how sure a detection is.
FORMS = [
    ("licensed license released distributed available published provided redistributed use", r"[a-z]+ under (an? |the )?(terms of )?(the )?(conditions of )?(the )?(%s)( (public )?license)?", 1.0),
    ("under", r"under (an? |the )?(terms of )?(the )?(%s) (public )?license", 0.9),
    ("spdx license", r"(spdx )?license (identifier )?(%s)( license)?", 0.9),
    ("the this", r"th(e|is) (%s) license", 0.7),
    ("", rf"(%s)( license)?(?<!^(?:{COMMON}))", 0.5),
]
#: Phrases that always count, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LONGEST = 16


def spellings(pattern: str) -> set[str]:
    """All texts that a pattern of plain characters, groups, alternatives, ranges and ``?`` matches."""

    def read(i: int) -> tuple[set[str], int]:
        done, now = set(), {""}
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                done, now, i = done | now, {""}, i + 1
                continue
            piece = {pattern[i]}
            if pattern[i] == "(":
                piece, i = read(i + 1)
            elif pattern[i] == "[":
                end = pattern.index("]", i)
                piece, i = {chr(c) for c in range(ord(pattern[i + 1]), ord(pattern[end - 1]) + 1)}, end
            i += 1
            if pattern[i : i + 1] == "?":
                piece, i = piece | {""}, i + 1
            now = {a + b for a in now for b in piece}
        return done | now, i

    return read(0)[0]


def keywords() -> str:
    """Pattern for the longest word of each spelling of a licence's name. Every rule and phrase holds such a name."""
    words = {max(name.split(), key=len) for names in LICENSES.values() for name in spellings(names)}
    return f"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(words))})(?![a-z0-9])"


def rules() -> list[dict]:
    """All rules in order of priority: surer forms first, then specific licences first."""
    return [
        {"leads": leads.split() or sorted({name.split()[0] for name in spellings(names)}), "pattern": f"^(?:{form % names})(?= )", "label": label, "sure": sure}
        for leads, form, sure in FORMS
        for label, names in LICENSES.items()
    ]


def license_notices(docs: DataFrame) -> DataFrame:
    """Add what licence notices each text holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped. Words are runs of letters,
    digits and non-ASCII characters, with A-Z lower-cased, counted from 0. Null and empty texts
    hold none. Each row is read by itself, so repeated ids don't matter.

    Returns ``doc_id, n_words, phrases, notices``: ``phrases`` lists start and label of every
    place of a fixed phrase, ``notices`` start, end, label and sureness of the detections kept.
    """
    schema = "array<struct<leads: array<string>, pattern: string, label: string, sure: double>>"
    ordered = F.from_json(F.lit(json.dumps(rules())), schema)
    leads = sorted({word for rule in rules() for word in rule["leads"]} | {p.split()[0] for p in PHRASES})
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(text.rlike(keywords()), F.filter(F.split(lower, SEPARATORS), lambda w: w != "")).otherwise(F.array().cast("array<string>"))

    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(leads), i)), lambda i: i.isNotNull())
    scenes = F.transform("places", lambda i: F.struct(i.alias("start"), F.get("words", i).alias("lead"), F.concat(F.array_join(F.slice("words", i + 1, LONGEST), " "), F.lit(" ")).alias("said")))

    def standing(phrase: str, label: str) -> Column:
        found = F.filter("scenes", lambda s: s["said"].startswith(phrase + " "))
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label")))

    phrases = F.flatten(F.array(*(standing(phrase, label) for phrase, label in PHRASES.items())))

    def detections(scene: Column) -> Column:
        hits = F.filter("rules", lambda r: F.array_contains(r["leads"], scene["lead"]) & F.regexp_like(scene["said"], r["pattern"]))
        length = lambda r: F.size(F.split(F.regexp_substr(scene["said"], r["pattern"]), " "))
        return F.transform(hits, lambda r, n: F.struct(scene["start"].alias("start"), (-scene["start"] - length(r)).alias("back"), n.alias("order"), r["label"].alias("label"), r["sure"].alias("sure")))

    # In order of start, then of length, a detection lies within an earlier one if it ends no later than all before it.
    kept_type = "array<struct<start: int, end: int, label: string, sure: double>>"
    kept = F.aggregate(
        F.array_sort(F.flatten(F.transform("scenes", detections))),
        F.struct(F.lit(0).alias("reach"), F.array().cast(kept_type).alias("kept")),
        lambda got, d: F.when(-d["back"] <= got["reach"], got).otherwise(F.struct(
            (-d["back"]).alias("reach"),
            F.concat(got["kept"], F.array(F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["sure"].alias("sure")))).alias("kept"),
        )),
        lambda got: got["kept"],
    )
    return (
        docs.select("doc_id", F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"), words.alias("words"))
        .withColumn("places", places)
        .withColumn("scenes", scenes)
        .withColumn("rules", ordered)
        .select("doc_id", "n_words", phrases.alias("phrases"), kept.alias("notices"))
    )
