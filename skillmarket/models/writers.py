"""Template-based text models for briefings, and a loader for a configured language model.

Each function returns a self-contained closure, so executors do not need this package to run it.
"""

from pkgutil import resolve_name

from pyspark.sql import SparkSession

from skillmarket.operators.briefings import NO_GAP, PROMPT_LABELS, SECTIONS, TextModel

MODEL_SETTING = "spark.skillmarket.textModel"


def load_configured_model(spark: SparkSession) -> tuple[str, TextModel]:
    """Return the name and model configured as ``package.module:function``, defaulting to the template model."""
    name = spark.conf.get(MODEL_SETTING, None)
    return (name, resolve_name(name)) if name else ("template", template_model())


def placeholder_model() -> TextModel:
    """Return a stub for no-cost test runs that answers ``Briefing for NAME.``, whitespace-padded like real output."""
    return _make_template_model("\tBriefing for {company_name}.\n")


def template_model() -> TextModel:
    """Return a model that renders the four sections from templates, restating the gap without interpreting it."""
    focus = "The postings of {company_name} ask for {skills_text}."
    caveat = (
        "Descriptions are often cut off, so the postings may understate what is needed."
    )
    with_gap = (
        focus,
        "Other employers also ask for {missing_text}.",
        "Check with the hiring teams which of these skills their work needs, then train or recruit for those.",
        f"Skills that only competitors advertise may be hard to hire for later. {caveat}",
    )
    without_gap = (
        focus,
        "That is every skill detected in the market.",
        "Keep the postings current and review them after the next refresh.",
        f"Asking for everything means competing with every other employer. {caveat}",
    )
    gap_model, no_gap_model = (
        _make_template_model(
            "\n\n".join(f"{heading}\n{text}" for heading, text in zip(SECTIONS, texts))
        )
        for texts in (with_gap, without_gap)
    )
    return lambda prompt: (
        no_gap_model(prompt) if prompt.endswith(NO_GAP) else gap_model(prompt)
    )


def _make_template_model(template: str) -> TextModel:
    """Build a model that parses the labeled fields from a prompt and substitutes them into ``template``."""
    (name_field, name_label), *list_fields = PROMPT_LABELS.items()

    def render(prompt: str) -> str:
        values = {}
        for field, label in reversed(list_fields):
            prompt, _, values[field] = prompt.rpartition(label)
        values[name_field] = prompt.partition(name_label)[2]
        return template.format_map(values)

    return render
