"""Which charset a file is written in, judged by how its accented letters stand.

UTF-8 proves itself, as other bytes hardly ever form valid UTF-8.  Single-byte
charsets do not: 0xC7 is Ç in one and Ã in another.  So every byte beyond ASCII is
read in each candidate charset together with its neighbours, and the candidate wins
in which these groups of characters are the most likely in Portuguese.
"""

from __future__ import annotations

import codecs
from collections import Counter
from functools import cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

SINGLE_BYTE = ("windows-1252", "ibm850")
#: Portuguese words that show where accented letters stand.
SAMPLE = """
são joão josé antônio antônia sebastião damião simão luís luísa inês andré mário márcia fátima flávio cláudia lúcia
sérgio césar hélio júlio célia rogério vinícius mônica verônica ângela jerônimo conceição assunção anunciação patrocínio
família união educação município câmara eleição seção fundação associação inscrição votação situação estação
número único público pública básica infância médio técnico católica índio água águas três até café pé avó avô você mês
português país saúde baú araújo piauí paraíba maranhão ceará pará amapá goiás esperança aliança criança graça praça
lourenço mendonça gonçalves açude ginásio colégio comunitário sítio córrego brejão riachão pavão ribeirão capitão irmã
mãe pão limões leões milhões nações olímpio virgílio horácio próximo antigo à às às vovó vitória glória memória história
1º 2º 3º 1ª 2ª 3ª nº
"""
#: What a character counts that the sample lacks in its place: accented letters of
#: Portuguese, other letters, and signs.
KNOWN, LETTER, SIGN = 1e-3, 1e-5, 1e-6


@cache
def _pairs() -> tuple[dict[str, float], str]:
    """How likely a character follows another in the sample; a blank parts words."""
    text = " " + " ".join(SAMPLE.split()) + " "
    first = Counter(text[:-1])
    pairs = {pair: n / first[pair[0]] for pair, n in Counter(map("".join, zip(text, text[1:]))).items()}
    return pairs, "".join(sorted(c for c in set(text) if ord(c) > 127))


def _likelihood(group: str) -> float:
    """Logarithm of how likely the middle of three characters stands between the others."""
    pairs, accented = _pairs()
    before, middle, after = (c.lower() if c.isalnum() else " " for c in group)
    own = group[1]
    least = KNOWN if own.lower() in accented else LETTER if own.isalpha() else SIGN
    if own.isupper() and group[0].islower():
        least *= 0.01  # no capitals inside a word
        return log(least) * 2
    if not own.isalpha():
        return log(SIGN) * 2
    return log(max(pairs.get(before + middle, 0), least)) + log(max(pairs.get(middle + after, 0), least))


def charset_of(content: bytes | None, candidates: tuple[str, ...] = SINGLE_BYTE) -> str | None:
    """``utf-8`` for valid UTF-8, else the likeliest candidate, the first of equals."""
    if content is None:
        return None
    try:
        content.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        pass
    values = np.frombuffer(b" " + content + b" ", np.uint8).astype(np.int32)
    at = np.flatnonzero(values > 127)
    groups, counts = np.unique(values[at - 1] << 16 | values[at] << 8 | values[at + 1], return_counts=True)
    texts = [int(g).to_bytes(3, "big") for g in groups]
    scores = [sum(n * _likelihood(t.decode(c, "replace")) for t, n in zip(texts, counts.tolist())) for c in candidates]
    return candidates[scores.index(max(scores))]


def same_text(content: bytes | None, one: str | None, other: str | None, known: tuple[str, ...]) -> bool | None:
    """Whether both charsets give the same text; null if one is not ``known``."""
    if content is None or one is None or other is None or not {one.lower(), other.lower()} <= set(known):
        return None
    if codecs.lookup(one) == codecs.lookup(other) or content.isascii():
        return True
    return content.decode(one, "replace").removeprefix("\ufeff") == content.decode(other, "replace").removeprefix("\ufeff")


def charset_column(content: Column, candidates: tuple[str, ...] = SINGLE_BYTE) -> Column:
    """``charset_of`` for each file; null content gives null."""
    @F.pandas_udf(StringType())
    def found(contents: pd.Series) -> pd.Series:
        return pd.Series([charset_of(c, candidates) for c in contents], dtype=object)

    return found(content)


def audit_declared(files: DataFrame, candidates: tuple[str, ...] = SINGLE_BYTE) -> DataFrame:
    """(path, declared, charset, agrees) of files (path, content, charset): the
    charset found in the bytes alone, and whether the declared one gives the same
    text.  ``agrees`` is null where no known charset is declared."""
    known = ("utf-8", *candidates)

    @F.pandas_udf(BooleanType())
    def agrees(contents: pd.Series, declared: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([same_text(c, d, f, known) for c, d, f in zip(contents, declared, found)], dtype=object)

    found = files.select("path", F.col("charset").alias("declared"), "content",
                         charset_column(F.col("content"), candidates).alias("charset"))
    return found.select("path", "declared", "charset", agrees("content", "declared", "charset").alias("agrees"))
