"""Reusable distributed operators: ranks and running sums, exact quantiles, top-k,
co-occurrence pairs, cosine neighbours, TF-IDF and score-curve evaluation."""
