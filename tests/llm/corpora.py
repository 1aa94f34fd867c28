"""Corpus test data and helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import plan

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key line number batch dropped words lines group limits kept n_words size signature key"
    " component_id lane spans seeds count place origin draw share rank host panel score best"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\n\none two\n\n",
    "ÉCOLE École İstanbul K straße \U0001f600\U0001f600 no break   end\x00nul\x85",
    "same " * 40,
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


class TextGenerator(random.Random):
    """Generates random text from a synthetic vocabulary."""

    def __init__(
        self, seed: int = 0, alphabet: str = "abcdefghijklmnop", lengths=range(2, 9)
    ):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(alphabet, k=self.choice(lengths))) for _ in range(3000)
        ]

    def words(self, n_words: int) -> list[str]:
        return self.choices(self.vocabulary, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.randrange(len(words))
            words[pos : pos + 1] = self.words(self.randrange(3))
        return " ".join(words)


def create_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def uses_python_udf(df: DataFrame) -> bool:
    return (
        re.search(r"^\(\d+\) \w*(Python|Pandas|Arrow)", plan(df), re.MULTILINE)
        is not None
    )
