import pytest

from spendline.llm import latent


@pytest.fixture
def fitted_texts(monkeypatch):
    """Record the number of texts passed to each ``latent.fit_space`` call during the test."""
    counts, original_fit_space = [], latent.fit_space

    def fit_space_spy(texts_df, *args):
        counts.append(texts_df.count())
        return original_fit_space(texts_df, *args)

    monkeypatch.setattr(latent, "fit_space", fit_space_spy)
    return counts
