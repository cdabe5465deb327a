"""DataFrame operators. Reading sources and writing results is left to the jobs in ``kinscore.plans``."""
