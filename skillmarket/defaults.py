"""Domain constants shared by several jobs."""

# The standard skill vocabulary, in tag output order.
SKILLS = (
    "Python",
    "SQL",
    "Power BI",
    "Excel",
    "Tableau",
    "AWS",
    "Azure",
    "Java",
    "JavaScript",
    "React",
    "Docker",
    "Kubernetes",
    "Git",
    "Salesforce",
    "SAP",
    "Machine Learning",
    "Data Analysis",
    "Scrum",
    "Agile",
    "Jira",
    "Linux",
    "C#",
    ".NET",
    "Node.js",
    "TypeScript",
)

# Size of the original vocabulary. Older jobs were tagged with only those terms.
ORIGINAL_TERM_COUNT = 7

# Placeholder for a missing company name, and the source's label for a missing category.
UNKNOWN = "Unknown"

# Country-level locations, which are not treated as cities.
COUNTRY_LOCATIONS = ("Deutschland",)

# The search API truncates descriptions to this many characters.
MAX_DESCRIPTION_LENGTH = 500

# Maximum number of pages to fetch per search term.
MAX_PAGES = 15
