"""Build the domain pool: life-science postings with their categories and tool mentions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.keywords import (
    TextFeature,
    among,
    contains_any,
    first_matching_category,
    mention_feature,
    extract_text_features,
    term_list_feature,
    word_count_feature,
)
from rolesieve.functions.text import join_fields
from rolesieve.operators.frames import filter_without_pushdown, select_existing
from rolesieve.operators.joins import with_tag_flag
from rolesieve.operators.sieve import BLOOM_CAPACITY, with_bloom_flag
from rolesieve.sources.lexicons import Lexicons

# Biotechnology and pharmaceutical manufacturing industry codes, and life-science keywords.
DOMAIN_INDUSTRIES = (12, 15, 3238)
DOMAIN_KEYWORDS = (
    "biotech",
    "genomic",
    "crispr",
    "gene therapy",
    "cell therapy",
    "bioinformatic",
    "synthetic biology",
    "biomanufacturing",
    "molecular biology",
    "life science",
    "pharma",
    "clinical trial",
    "biopharma",
    "proteomic",
    "multi-omic",
    "rna therapeutic",
    "mrna",
    "nucleic acid",
    "drug discovery",
    "biologics",
    "gmp",
    "genome editing",
)

# AI mention terms. Phrases match as substrings; abbreviations match as whole words.
AI_PHRASES = (
    "machine learning",
    "artificial intelligence",
    "deep learning",
    "generative ai",
    "neural network",
)
AI_WORDS = ("llm", "nlp")

# Regulatory filings, counted as case-sensitive whole-word matches.
FILING_WORDS = ("IND", "NDA")

MENTIONS = {
    "ai_ml_mention": mention_feature(AI_WORDS, AI_PHRASES),
    "python_mention": mention_feature(["python"]),
    "sas_mention": mention_feature(["sas"]),
    "ind_nda_hits": word_count_feature(FILING_WORDS),
}
MENTION_COLUMNS = tuple(MENTIONS)


class Taxonomy(NamedTuple):
    """A lexicon of category rules, its output column and the fallback when no rule matches."""

    lexicon: str
    column: str
    fallback: str


SCIENCE = Taxonomy("science_taxonomy", "taxonomy_category", "General Biotech / Other")
WORK_ROLE = Taxonomy("work_taxonomy", "wrc_category", "Other / Unclassified")

# Output columns of the classified pool.
CLASSIFIED_COLUMNS = (
    "job_id",
    "title",
    "company_name",
    "location",
    "formatted_experience_level",
    "min_salary",
    "med_salary",
    "max_salary",
    "normalized_salary",
    "pay_period",
    "remote_allowed",
    SCIENCE.column,
    WORK_ROLE.column,
    *MENTION_COLUMNS,
    "description",
)


@dataclass(frozen=True)
class DomainFilter:
    """A filter that matches postings with any of the given industry tags or keywords."""

    industries: Sequence[int] = DOMAIN_INDUSTRIES
    keywords: Sequence[str] = DOMAIN_KEYWORDS

    def flag_industry(
        self, postings: DataFrame, job_industries: DataFrame
    ) -> DataFrame:
        """Add the ``by_industry`` flag."""
        return with_tag_flag(
            postings,
            job_industries,
            "job_id",
            "industry_id",
            self.industries,
            "by_industry",
        )

    def flag_keyword(self, postings: DataFrame) -> DataFrame:
        """Add the ``by_keyword`` flag."""
        has_keyword = contains_any(posting_text(), self.keywords, with_arrow=True)
        return postings.withColumn("by_keyword", has_keyword)

    def flag(self, postings: DataFrame, job_industries: DataFrame) -> DataFrame:
        """Add both flags, matching keywords before the join so the text need not be shuffled."""
        return self.flag_industry(self.flag_keyword(postings), job_industries)

    def select(self, postings: DataFrame, job_industries: DataFrame) -> DataFrame:
        """Return the in-domain postings with both flags."""
        return self.flag(postings, job_industries).filter(in_domain())

    def shortlist(self, postings: DataFrame, job_industries: DataFrame) -> DataFrame:
        """Prefilter to in-domain postings without shuffling them; may include false positives."""
        tagged_ids_df = job_industries.filter(
            F.col("industry_id").isin(*self.industries)
        ).select("job_id")
        with_keyword_df = self.flag_keyword(postings)
        flagged_df = with_bloom_flag(
            with_keyword_df,
            "job_id",
            tagged_ids_df,
            "by_industry",
            n_keys=BLOOM_CAPACITY,
        )
        return filter_without_pushdown(flagged_df, in_domain()).drop(
            "by_industry", "by_keyword"
        )


LIFE_SCIENCE = DomainFilter()


def posting_text() -> Column:
    """Concatenate a posting's title and description."""
    return join_fields(" ", "title", "description")


def in_domain() -> Column:
    """Return a predicate for whether a flagged posting belongs to the domain pool."""
    return F.col("by_industry") | F.col("by_keyword")


def with_tool_mentions(postings: DataFrame) -> DataFrame:
    """Add the ``MENTION_COLUMNS``."""
    return _with_probes(postings, **MENTIONS)


def classify_postings(
    postings: DataFrame,
    job_industries: DataFrame,
    lexicons: Lexicons,
    domain: DomainFilter = LIFE_SCIENCE,
) -> DataFrame:
    """Add the domain flags, both categories and the tool mentions to every posting.

    Domain keywords, taxonomy terms and mentions are extracted in a single pass over the text.
    """
    taxonomies = (SCIENCE, WORK_ROLE)
    rule_terms = (
        rule.term
        for taxonomy in taxonomies
        for rule in lexicons.rules(taxonomy.lexicon)
    )
    search_terms = [*domain.keywords, *rule_terms]
    columns = {
        column: first_matching_category("_found", lexicons.rules(lexicon), fallback)
        for lexicon, column, fallback in taxonomies
    }
    columns["by_keyword"] = F.size(among("_found", domain.keywords)) > 0
    features_df = _with_probes(
        postings, **MENTIONS, _found=term_list_feature(search_terms)
    )
    return domain.flag_industry(
        features_df.withColumns(columns).drop("_found"), job_industries
    )


def build_classified_pool(
    postings: DataFrame,
    job_industries: DataFrame,
    lexicons: Lexicons,
    domain: DomainFilter = LIFE_SCIENCE,
) -> DataFrame:
    """Classify the in-domain postings and select the available ``CLASSIFIED_COLUMNS``.

    Prefiltering avoids classifying or shuffling the rest of the archive.
    """
    candidates_df = domain.shortlist(postings, job_industries)
    classified_df = classify_postings(candidates_df, job_industries, lexicons, domain)
    return select_existing(classified_df.filter(in_domain()), CLASSIFIED_COLUMNS)


def _with_probes(postings: DataFrame, **features: TextFeature) -> DataFrame:
    feature_cols = {name: F.col("_probed")[name] for name in features}
    features_df = postings.withColumn(
        "_probed", extract_text_features(posting_text(), **features)
    )
    return features_df.withColumns(feature_cols).drop("_probed")
