"""Directory layout for job output under a single root."""

from starsift.storage.filesystem import join

# Directory names for the two groups of analysis results.
PRODUCT_RESULTS = "product_analysis"
REVIEW_RESULTS = "review_analysis"


class OutputLayout:
    """Output paths shared between pipeline stages."""

    def __init__(self, root: str):
        self.root = str(root)
        self.clean_reviews = join(root, "clean_reviews")
        self.product_table = join(root, "product_table")
        self.quarantine = join(root, "quarantine")
        self.statistics = join(root, "statistics")
        self.processed_summary = join(self.statistics, "processed_summary")
        self.product_analysis = join(root, PRODUCT_RESULTS)
        self.review_analysis = join(root, REVIEW_RESULTS)
        self.enrichment = join(root, "enriched_reviews")
        self.enriched_reviews = join(self.enrichment, "reviews")
        self.findings = join(root, "findings")

    def report(self, name: str) -> str:
        """Return the path of the named job report."""
        return join(self.root, "reports", f"{name}.json")

    def result_folders(self, group: str) -> list[str]:
        """Return the search paths for a result group, with enriched results first."""
        return [join(self.enrichment, group), join(self.root, group)]
