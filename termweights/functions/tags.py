"""Fixed tag and morphology tables used by tagging and lemmatization."""

from __future__ import annotations

# Penn Treebank tags whose tokens are dropped before lemmatization: function words, adverbs,
# numbers, symbols, foreign words, punctuation and brackets. Compared case-sensitively.
BLOCKED_TAGS = [
    "DT", "CD", "CC", "EX", "IN", "MD", "PDT", "PRP", "PRP$", "RB", "RBR", "RBS", "RP", "POS",
    "SYM", "TO", "UH", "WP", "WP$", "WRB", "WDT", "FW",
    "#", "$", "(", ")", ",", ".", ":",
    "LRB", "RRB", "LCB", "RCB", "LSB", "RSB", "-LRB-", "-RRB-", "B-",
    '"', "''", "``", " ",
]

# Fine tags mapped to the lexicon's parts of speech; every other tag counts as a noun.
NOUN_TAGS = ["NN", "NNS", "NNP", "NNPS"]
VERB_TAGS = ["VB", "VBD", "VBG", "VBN", "VBP", "VBZ"]
ADJECTIVE_TAGS = ["JJ", "JJR", "JJS"]

# Tag given to tokens the tag lexicon does not know.
DEFAULT_TAG = "NN"

# Inflection rules by part of speech, in the order they are tried: (ending, replacement);
# an empty replacement removes the ending.
MORPH_RULES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"),
          ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}

# Familiarity bands of a sense count: (upper bound inclusive, label).
POLYSEMY_BANDS = [(0, "0"), (1, "1"), (2, "2"), (4, "3-4"), (8, "5-8"), (16, "9-16"),
                  (32, "17-32")]
POLYSEMY_TOP_BAND = "over 32"
