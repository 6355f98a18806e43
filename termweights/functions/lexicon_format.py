"""Fixed tables of the classic lexicon file format."""

# Pointer symbols of the data files and the relation names they stand for. Adjective pertainyms
# and adverb derivations share the backslash symbol.
POINTER_SYMBOLS = {
    "!": "antonym", "@": "hypernym", "@i": "instance_hypernym", "~": "hyponym", "~i": "instance_hyponym",
    "#m": "member_holonym", "#s": "substance_holonym", "#p": "part_holonym",
    "%m": "member_meronym", "%s": "substance_meronym", "%p": "part_meronym",
    "=": "attribute", "+": "derivation", ";c": "domain_topic", "-c": "domain_member_topic",
    ";u": "domain_usage", "-u": "domain_member_usage", ";r": "domain_region", "-r": "domain_member_region", "<": "participle",
    "*": "entailment", ">": "cause", "^": "also", "$": "verb_group", "&": "similar", "\\": "pertainym",
}

# Lexicographer file names in file-number order (0 to 44).
LEXICOGRAPHER_FILES = [
    "adj.all", "adj.pert", "adv.all", "noun.Tops", "noun.act", "noun.animal", "noun.artifact",
    "noun.attribute", "noun.body", "noun.cognition", "noun.communication", "noun.event", "noun.feeling",
    "noun.food", "noun.group", "noun.location", "noun.motive", "noun.object", "noun.person",
    "noun.phenomenon", "noun.plant", "noun.possession", "noun.process", "noun.quantity", "noun.relation",
    "noun.shape", "noun.state", "noun.substance", "noun.time", "verb.body", "verb.change",
    "verb.cognition", "verb.communication", "verb.competition", "verb.consumption", "verb.contact",
    "verb.creation", "verb.emotion", "verb.motion", "verb.perception", "verb.possession", "verb.social",
    "verb.stative", "verb.weather", "adj.ppl",
]

# File suffix per part of speech.
POS_FILES = {"n": "noun", "v": "verb", "a": "adj", "r": "adv"}
