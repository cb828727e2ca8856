"""A small synthetic dataset for bootstrapping a PII tagger when no labelled data is available yet.

Each line mixes filler text with PII in typical contexts and hard negatives that resemble it. All values are randomly
generated, not taken from real people.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinfold.llm.word_shapes import CUE_WORDS

# Template syntax: # is a digit, {a|b} is a choice, and <name> is a placeholder filled by `_LineGenerator.value`.
# The labelled span is delimited by « and ».
_PII_TEMPLATES = {
    "email": [
        "«<word>{|.<word>|_<word>|.##|##}@<word>{|#}.{|<word>.}<domain>»",
        "«<word>{|.<word>| dot <word>} at <word> dot <domain>»",
        "«<word>{|.<word>|##} {[at]|(at)|AT} <word> {[dot]|(dot)|DOT} <domain>»",
        "«<word>{|.<word>}{[at]|(at)}<word>{[dot]|(dot)|.}<domain>»",
    ],
    "ip": ["«{##|1##|2##}.{#|##|1##}.{#|##|1##}.{#|##|1##}»{||:####}"],
    "card": [
        "«################»{||| ##/##| ###}",
        "«#### #### #### ####»{|| ##/##}",
        "«####-####-####-####»",
    ],
    "phone": [
        "{|<Phone>: |<phone> }«+{#|##} {(###) ###-####|## #### ####|### ### ###}»",
        "{|<phone> }«{(###) ###-####|###-###-####|###.###.####}»",
        "{<Phone>|<phone>}{|:|.| us at| me at} «{0# ## ## ## ##|0### #######|###-####|##########|0## #### ####}»",
    ],
    "name": [
        "<Title>{|.} «{|<Given name> |<Word> }<Word>»",
        "<Greeting>{|,} «{<Given name>|<Word>} <Word>»",
        "{<Person>:|my name is|<person>} «{<Given name>|<Word>} <Word>»",
        "«<Given name> {|||<Letter>. }<Word>{|||-<Word>}»",
    ],
    "address": ["{|at }«{#|##|###|####} <Word> {||<Word> }<Street>»"],
    "identity": [
        "{|<IDENTITY>: |<identity> }«###-##-####»",
        "{<IDENTITY>|<Identity>|<identity>}{|:| is| no.} «{#########|<Letter>########}»",
        "<IDENTITY>{|:} «<Letter><Letter>####################»",
        "{|<IDENTITY> }«<Letter><Letter>## #### #### #### #### ##»",
    ],
    "secret": [
        '{|api_|access_}{<secret>|<SECRET>|<Secret>}{ = |=|: }"«<random>»"',
        "{|api_|API_}{<secret>|<SECRET>|<Secret>}{ = |=|: | is | }«{|||sk-|ghp_}<random>»",
        "{<secret>|<Secret>}{=|: | = }«{<word>|<Word>}{#|##|####}»",
        "«{<key prefix>-<random>|<key prefix>_<random>|<access key>|<access key>}»{||| <Word>}",
    ],
    None: [
        "{<Word> <Word>|<Word> <Word> <Word>|the <WORD> <Word> <Word> <Word>|the <WORD> <Word>"
        "|<WORD> <WORD>-<WORD> #.#}",
        "{<catalog>|<Catalog>|<CATALOG>}{|:| no.} {#|#.#|#.##.#|######|##########|###-#-##-######-#|<random>}",
        "{####-##-##|##/##/####|##.##.####|##:##|####-####|## <Word> ####|<Word> ##, ####|(c) #### <Word> <Word>}",
        "{#|##|###|####|#####|######|#.##|##%|$#,###.##|#,###,###|# ### ###|## ## ##|(###)|##-##}",
        '{<word> = "<word>"|<word>: <Word>|<word>##|<word>_<word>|<random>|@<word>|<word>.<domain>|<word> = ##}',
        "{https://|www.}<word>.<domain>/<word>{|/####}",
        "{the|a|The} <cue> {<word>|is <word>|of <Word>}",
        "{.|!} <Cue>{ <word>| <word>|, <word>}",
        "<stutter>",
        ". {<Street>|At|<Verb>|<Domain>}. <Word>",
    ],
}

_FILLER_WORDS = "a and at by de der die el en es for from in is it la le of on st the to un und was with".split()
_LETTERS = "aaeeeiioouchlnnrrssttdgmpbéèñüß"
_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_letters + string.digits,
)


def generate_synthetic_spans(
    spark: SparkSession, n_rows: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` texts, each labelled with its PII spans."""
    texts, spans = zip(
        *(
            _LineGenerator(Random(f"{seed} {index}")).labelled()
            for index in range(n_rows)
        )
    )
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, pa.list_(span_type))})
    )


class _LineGenerator:
    def __init__(self, rng: Random) -> None:
        self._chance = rng
        self._marks = rng.choice(
            [["", "", "", "", "", ",", ".", "."]] * 8
            + [[" |"], [*"!?;:)*#$%&", "", "!!", "**"]]
        )

    def labelled(self) -> tuple[str, list[tuple[str, int, int]]]:
        text, spans = self._filler(at_start=True), []
        for kind in self._chance.choices(
            [*_PII_TEMPLATES, None, None, None, None, "name"], k=2
        ):
            snippet = self._filled(self._chance.choice(_PII_TEMPLATES[kind]))
            if kind:
                spans.append(
                    (
                        kind,
                        len(text) + snippet.index("«"),
                        len(text) + snippet.index("»") - 1,
                    )
                )
            punctuation = self._chance.choice(self._marks)
            text = text.rstrip() if snippet[0] in ".!" else text
            text += (
                re.sub("[«»]", "", snippet)
                + punctuation
                + " "
                + self._filler(at_start=punctuation == ".")
            )
        return text.rstrip(), spans

    def value(self, placeholder: str) -> str:
        """Generate a random value for `placeholder`. Words and cue words follow the placeholder's letter case."""
        rng = self._chance
        match placeholder.lower():
            case "random":
                return "".join(
                    rng.choices(
                        rng.choice(_ALPHABETS), k=rng.choice([16, 20, 24, 32, 40, 64])
                    )
                )
            case "access key":
                return "A" + "".join(
                    rng.choices(string.ascii_uppercase + string.digits, k=19)
                )
            case "stutter":
                return " ".join(
                    [self.value(rng.choice(["word", "Word", "cue", "Cue", "Letter"]))]
                    * 7
                )
            case "letter":
                return rng.choice(string.ascii_uppercase)
            case "word":
                word = "".join(
                    rng.choices(
                        _LETTERS, k=rng.choice([2, 3, 4, 5, 6, 7, 8, 10, 14, 21])
                    )
                )
            case cue_group:
                word = rng.choice(
                    (
                        CUE_WORDS.get(cue_group) or rng.choice(list(CUE_WORDS.values()))
                    ).split()
                )
        return (
            word.upper()
            if placeholder.isupper()
            else word if placeholder.islower() else word.capitalize()
        )

    def _filled(self, template: str) -> str:
        template = re.sub(
            r"\{(.*?)\}",
            lambda match: self._chance.choice(match[1].split("|")),
            template,
        )
        template = re.sub("#", lambda _: self._chance.choice(string.digits), template)
        return re.sub("<(.*?)>", lambda match: self.value(match[1]), template)

    def _filler(self, *, at_start: bool) -> str:
        text = ""
        for _ in range(self._chance.randrange(6)):
            word = self._chance.choice(
                [self.value("word"), self._chance.choice(_FILLER_WORDS)]
            )
            punctuation = self._chance.choice(self._marks)
            text += f"{word.capitalize() if at_start else word}{punctuation} "
            at_start = punctuation == "."
        return text
