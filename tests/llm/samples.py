"""Synthetic test documents, including edge cases."""

import random
import string

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Syllables and stopwords for the synthetic languages.
SYLLABLES = {
    "north": "sk tr ald orn vik hel gar und bjo ett".split(),
    "south": "ma li cio ña que ra bel to és zu".split(),
    "east": "ка ли мо ст ро не жи ва пу де".split(),
}
STOPWORDS = {
    "north": "og det er en til".split(),
    "south": "la y que el con".split(),
    "east": "и в не на он".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key doc spans digest n_bytes rest touched block shard slot size start offset length ids "
    "queue score found component_id n_tokens file kept"
).split()


def generate_text(seed, words, language="north"):
    """Generate text with the given word count, deterministically for a given seed."""
    rng = random.Random(f"{seed} {language}")

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(STOPWORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(words))


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def row(doc_id, text, lang="north", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_multilingual_rows(num_languages, words):
    """Generate one document of random words per language."""
    rng = random.Random(0)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=9))
        for _ in range(num_languages * words)
    )
    return [
        row(n, " ".join(doc_words), f"lang{n}")
        for n, doc_words in enumerate(zip(*[random_words] * words))
    ]


def make_edge_case_rows():
    """Return rows with nulls, blank and very long texts, duplicate rows and IDs, and extreme IDs."""
    duplicate_row = row(9001, generate_text("twice", 70))
    return [
        row(9000, None),
        duplicate_row,
        duplicate_row,
        row(9002, ""),
        row(9003, " \t\r\n\x0b\x0c "),
        row(9004, generate_text("unlabelled", 60), lang=None, source=None),
        row(None, generate_text("nameless", 60)),
        (None, None, None, None, None),
        row(9005, generate_text("long", 40_000)),
        row(9006, "x" * 3000),
        row(9007, "Ünï çödé   日本語 😀😀 a\x00b İSTANBUL ΟΔΟΣ é " * 6),
        row(9008, generate_text("one id", 30)),
        row(9008, generate_text("two texts", 30)),
        row(-(2**63), "One"),
        row(2**62, "12345 !!! ..."),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = spark.createDataFrame(rows, SCHEMA)
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return docs_df.selectExpr("*", *extra_columns).repartition(partitions)


def to_sorted_tuples(rows):
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()
