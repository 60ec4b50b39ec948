"""Secret scan: known forms of credentials, and further tokens whose characters look drawn at random.

A token of 20 or more characters is compared with written text in the smallest usual encoding that holds it.  Three
tests look at how evenly its alphabet is used, how often it changes between letters and digits, and whether neighbouring
characters depend on each other.  Tokens of one length class compete in one false-discovery procedure over the whole
corpus, since long tokens give clearer evidence than short ones.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.session import cut_lineage

KINDS = ["assign", "access", "hex", "random"]  # spans that start together stand in this order
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")  # every match of the next two lies within one such run
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ENCODINGS = ["0123456789", "0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase, string.ascii_uppercase,
             string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits,
             string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/-_="]
REPEAT_RATE = 0.0667  # chance that two letters of written text are the same
SWITCH_RATE = 0.15  # how often identifiers and words change between lower case, upper case and digits
TOP_SCORE = 200


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> float:
    """The chance that written text or an identifier looks as random as ``token``; 1 for ordered or repeated characters."""
    n = len(token)
    alphabet = next(x for x in ENCODINGS if set(token) <= set(x))
    k = len(alphabet)
    # Uniformity: text reuses few letters, so its chi-squared statistic grows with its length.
    excess = max(0.0, k * REPEAT_RATE - 1)
    chi2 = k / n * sum(c * c for c in Counter(token).values()) - n
    even = _tail((k - 1 + (n - 1) * excess - chi2) / math.sqrt(2 * (k - 1) + 4 * n * excess)) if excess else 1.0
    # Runs of one kind of character; signs only separate the words of an identifier.
    kinds = [c.isdigit() + 2 * c.isupper() for c in token if c.isalnum()]
    changes, places_between = sum(a != b for a, b in zip(kinds, kinds[1:])), max(1, len(kinds) - 1)
    switching = _tail((changes - 0.5 - places_between * SWITCH_RATE)
                      / math.sqrt(places_between * SWITCH_RATE * (1 - SWITCH_RATE)))
    # Serial correlation: counting, alternating and repeated characters depend on the one before.
    places = [alphabet.index(c) for c in token]
    mean = sum(places) / n
    spread = sum((x - mean) ** 2 for x in places)
    serial = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:])) / spread if spread else 1.0
    if 2 * _tail(abs(serial + 1 / n) * math.sqrt(n)) < 0.001:
        return 1.0
    joint = -math.log(max(even, 1e-100)) - math.log(max(switching, 1e-100))
    return math.exp(-joint) * (1 + joint)


def length_class(n: int) -> int:
    """Classes grow by a factor of the square root of two from 20 characters."""
    return int(2 * math.log2(n / 20))


def find(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of the known forms, and all tokens with their length class and score (minus twice the decimal logarithm of
    :func:`randomness`).  Positions count code points; an end is exclusive."""
    known, tokens = [], []

    def add(kind: int, match: re.Match, offset: int = 0) -> None:
        known.append({"start": match.start() + offset, "kind": kind, "end": match.end() + offset})

    if ":" in text or "=" in text:
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                add(0, match)
    for run in RUN.finditer(text):
        token = run[0]
        for kind, pattern, least in ((1, ACCESS, 20), (2, HEX, 24)):
            for match in pattern.finditer(token):
                if len(match[0]) >= least:
                    add(kind, match, run.start())
        score = min(TOP_SCORE, int(-2 * math.log10(max(randomness(token), 1e-150))))
        tokens.append({"start": run.start(), "end": run.end(), "length_class": length_class(len(token)), "score": score})
    return known, [x | {"new": not any(a["start"] < x["end"] and x["start"] < a["end"] for a in known)} for x in tokens]


def found_in(text: Column) -> Column:
    """The known spans and the tokens of each text."""
    @F.pandas_udf("known array<struct<start:int,kind:int,end:int>>, "
                  "tokens array<struct<start:int,end:int,length_class:int,score:int,new:boolean>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find(x) for x in texts.fillna("")], columns=["known", "tokens"])
    return spans(text)


def least_scores(tokens: Column, found: DataFrame, rate: float) -> dict[int, int]:
    """For each length class the least score at which at most ``rate`` of the tokens taken are expected to be text.

    The table of counts has a row for each length class and score, whatever the size of the corpus.
    """
    counts = (found.select(F.explode(tokens).alias("token")).groupBy("token.length_class", "token.score").count()
              .orderBy("length_class", F.desc("score")).collect())
    least, taken = {}, Counter()
    total = Counter()
    for row in counts:
        total[row["length_class"]] += row["count"]
    for row in counts:
        taken[row["length_class"]] += row["count"]
        if 10 ** (-row["score"] / 2) * total[row["length_class"]] <= rate * taken[row["length_class"]]:
            least[row["length_class"]] = row["score"]
    return least


def joined(spans: Column) -> Column:
    """Spans as kind:start:end by start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame, rate: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` with arrays of spans (start, kind, end; kind counts :data:`KINDS` from 0): known for the known forms,
    and random for further tokens at a false-discovery rate of ``rate``.

    One row for each row of ``docs``; null and empty texts have no spans.  Texts are read once; their spans are kept in
    the checkpoint folder while the corpus-wide limits are worked out.
    """
    found = cut_lineage(docs.select(F.col(id_col), found_in(F.col(text_col)).alias("found"))
                        .select(id_col, "found.known", "found.tokens"))
    limits = least_scores(F.col("tokens"), found, rate)
    enough = F.create_map(*[F.lit(x) for pair in (limits or {-1: 0}).items() for x in pair])
    random = F.transform(F.filter("tokens", lambda x: x["new"] & (x["score"] >= enough[x["length_class"]])),
                         lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end")))
    return found.select(id_col, "known", random.alias("random"))
