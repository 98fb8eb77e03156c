import random

from innledger.llm.quality import fit_quality, score_quality
from tests.llm.support import column, documents
from tests.llm.test_classifiers import plain


def test_repetitive_text_is_low_quality_without_repetitive_training_examples(spark):
    rng = random.Random(7)
    docs = documents(
        spark, [plain(rng).replace(" ", " " if i % 4 else " | ") for i in range(600)]
    )
    model = fit_quality(docs, docs.where("doc_id % 4 = 1"))
    paragraph = plain(rng)
    sentence = " ".join(paragraph.split()[:12])
    text_with_one_repeat = " ".join([sentence, plain(rng), sentence])
    texts = [
        paragraph,
        text_with_one_repeat,
        " ".join([sentence] * 7),
        " ".join([paragraph] * 5),
    ]
    assert column(score_quality(documents(spark, texts), model), "predicted") == [
        1,
        1,
        0,
        0,
    ]
