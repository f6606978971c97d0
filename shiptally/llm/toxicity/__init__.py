"""Toxicity scoring with weak supervision.

Cheap labeling functions ("voters"), built from lexicons and regex patterns, each flag some toxic
texts. A generative label model estimates their accuracies and correlations from their votes on the
whole corpus, and converts the votes into probabilistic labels. A linear classifier is trained on
those labels with its own learned vocabulary, so it generalizes beyond the voters. Ground-truth
labels are optional; if provided, they are used to learn additional lexicons in any language and to
anchor the label model.

Scores depend only on the text, which is scanned in one pass without truncation. Null text is
treated as empty and scores like any text with no matches. A score equal to the threshold counts as
toxic. Null labels are ignored, and conflicting labels resolve to toxic. Duplicate rows get the same
score. Rows with a null `doc_id` are scored but not used to train the classifier. Extra columns are
ignored, and preserved by `drop_toxic`. Empty input produces empty output, and a model that
classifies nothing as toxic.
"""

from shiptally.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

__all__ = [
    "THRESHOLD",
    "ToxicityModel",
    "drop_toxic",
    "fit_toxicity_model",
    "score_toxicity",
]
