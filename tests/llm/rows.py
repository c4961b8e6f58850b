"""Small document tables made up for the tests."""

import random

#: Columns of documents, and others whose names operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, size string, "
          "n_tokens string, `start` string, document string, `at` string")
WORDS = {
    "en": "the water and this house with thing over that children would which through night morning".split(),
    "de": "der das und nicht schön über straße werden zwischen möchte können fenster größe jetzt".split(),
    "fr": "les une dans pour avec être très même où après français quelque toujours beaucoup".split(),
    "el": "και το είναι που για από ένα νερό δρόμος νύχτα πρωί μόνο μεταξύ μεγάλο".split(),
    "ru": "это который человек время когда вода дорога ночь утро только через между большой".split(),
}


def sentence(seed: int, words: int, lang: str = "en") -> str:
    """Words of a language in an order that depends on the seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + (str(pick.randrange(50)) if pick.random() < 0.5 else "")
                    for _ in range(words))


def documents(spark, texts, **columns):
    """A table of ``texts``, numbered from 0, or with the given columns."""
    ids = columns.get("doc_id", range(len(texts)))
    langs, sources = (columns.get(c, [None] * len(texts)) for c in ("lang", "source"))
    rows = [(i, t, lang, s, None if t is None else len(t), "x", "x", "x", "x", "x", "x")
            for i, t, lang, s in zip(ids, texts, langs, sources)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null and empty texts, white space only, one word, other scripts, symbols,
#: special tokens, runs of spaces and breaks, no spaces at all, a long text.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "日本語の文章です。", "!!! ### $$$", "a<|endoftext|>b <|endoftext|>", "a  b   c\n\n\nd \n e\r\n",
    "é ́x  y z", "'s don't we'll I'M", "x" * 5000, "İstanbul ǅ ß ﬁ", sentence(1, 30_000), "one", "one",
]
