"""DataFrame-in, DataFrame-out operators. None of them writes; the plans do."""
