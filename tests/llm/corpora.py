"""Small test corpora. All texts are synthetic."""

import random

from cohortwatch.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  \n\n",
    "It's they'll ''s !'re we'VE 'tis o'clock'",
    "ÄÖÜ ß İ ǅ naïve café, 3½ ٣٤ Ⅷ x² 日本語のテキスト。🙂👍🏽 e\u0301",
    "no\u00a0break \u00a0 em\u2003space\u2028line\u0085next \u3000\n\u200b\ufeff \x1c\x1f x",
    "nul\x00inside nul\x00 nul \x7f",
    "a  b   c\n\nd \n e\t\tf \t",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "la " * 200,
    "#*$%&|<> 12ab34 ...a,b;c",
]

# Names that collide with the operators' output or temporary columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    rank variant row number words lines spans weight size draw node cell label component stratum language fences
    n_words n_tokens kept copies target score items item_ids place origin sequence license records col _hash _salt
    _own_0_74657874 a.b
""".split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text by sampling words uniformly from a vocabulary, with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(' ' * 14 + chr(10))}"
        for _ in range(n_words)
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from texts, or from tuples in which language and source are optional."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return create_small_dataframe(
        spark, [row + ("en", "web")[len(row) - 2 :] for row in tuples], DOCUMENT_SCHEMA
    ).repartition(partitions)


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``."""
    return {
        doc_id: tuple(values)
        for doc_id, *values in df.select("doc_id", *columns).collect()
    }
