"""Language identification using a small byte-level convolutional network."""

from cabrank.llm.language.identification import (
    UNDETERMINED,
    LanguageModel,
    fit_languages,
    with_language,
)

__all__ = ["UNDETERMINED", "LanguageModel", "fit_languages", "with_language"]
