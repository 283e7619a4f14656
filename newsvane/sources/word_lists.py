"""Default stop words and a starter sentiment lexicon for users who have not supplied their own."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

_LANGUAGE_NAMES = {"en": "english", "pt": "portuguese", "es": "spanish"}

# Common sentiment words in news text, by language and polarity. Words must be unique in a
# lexicon, so spellings shared by Portuguese and Spanish are listed under Spanish.
_STARTER_WORDS = {
    "en": {
        1.0: "excellent outstanding triumph wonderful best",
        0.5: "good better success successful win victory peace growth safe praised",
        -0.5: "bad worse crisis loss defeat failure corrupt violent dangerous scandal",
        -1.0: "terrible horrible disaster tragedy worst",
    },
    "pt": {
        1.0: "ótimo ótima maravilhoso maravilhosa excepcional",
        0.5: "bom boa melhor sucesso vitória crescimento esperança elogiado acordo avanço",
        -0.5: "mau ruim pior crise perda fracasso corrupção perigoso escândalo ameaça",
        -1.0: "péssimo péssima terrível horrível tragédia",
    },
    "es": {
        1.0: "excelente maravilloso maravillosa magnífico triunfo",
        0.5: "bueno buena mejor éxito victoria paz crecimiento feliz esperanza acuerdo",
        -0.5: "malo peor pérdida derrota fracaso corrupción violento peligroso escándalo amenaza",
        -1.0: "pésimo pésima desastre catástrofe tragedia",
    },
}


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's built-in English, Portuguese and Spanish stop words."""
    rows = [
        {"lang": lang, "word": word}
        for lang, name in _LANGUAGE_NAMES.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return a minimal lexicon. Use :func:`newsvane.learning.polarity.learn_lexicon` to train a better one."""
    rows = [
        {"word": word, "lang": lang, "polarity": polarity}
        for lang, words_by_polarity in _STARTER_WORDS.items()
        for polarity, words in words_by_polarity.items()
        for word in words.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
