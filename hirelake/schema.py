"""Column names, weights and defaults shared across the library."""

# The eight candidate scores, in the order models and requests use them.
FEATURES = [
    "education_score",
    "experience_score",
    "leadership_score",
    "certification_score",
    "skills_match_score",
    "industry_relevance_score",
    "interview_score",
    "culture_fit",
]

# Weight of each score in the total, in tenths: experience and leadership
# count 0.2, the other six 0.1.
SCORE_WEIGHTS_TENTHS = {
    "education_score": 1,
    "experience_score": 2,
    "leadership_score": 2,
    "certification_score": 1,
    "skills_match_score": 1,
    "industry_relevance_score": 1,
    "interview_score": 1,
    "culture_fit": 1,
}

# Raw candidate record columns, in file order. All are text in bronze.
CANDIDATE_COLUMNS = [
    "candidate_id", "first_name", "last_name", "email", "phone",
    "current_title", "current_company", "years_total_experience",
    "years_hr_experience", "years_leadership", "education_level",
    "certifications", "industries", "direct_reports_managed",
    "budget_managed_millions", "location", "resume_filename", "job_id",
    *FEATURES, "hired",
]

CANDIDATE_INT_COLUMNS = [
    "years_total_experience", "years_hr_experience", "years_leadership",
    "direct_reports_managed", *FEATURES, "hired",
]
CANDIDATE_DOUBLE_COLUMNS = ["budget_managed_millions"]

# Raw job record columns, in file order.
JOB_COLUMNS = [
    "job_id", "title", "department", "location", "min_years_experience",
    "min_hr_years", "min_leadership_years", "required_education",
    "preferred_certifications", "required_skills", "preferred_skills",
    "salary_min", "salary_max", "team_size", "reporting_to", "description",
]
JOB_INT_COLUMNS = ["min_years_experience", "min_hr_years", "min_leadership_years", "team_size"]
JOB_DOUBLE_COLUMNS = ["salary_min", "salary_max"]

# Gold summary: candidate fields without phone, the scores, the total, the
# outcome, then the job's fields.
GOLD_COLUMNS = [
    "candidate_id", "first_name", "last_name", "email", "current_title",
    "current_company", "years_total_experience", "years_hr_experience",
    "years_leadership", "education_level", "certifications", "industries",
    "direct_reports_managed", "budget_managed_millions", "location",
    "resume_filename", "job_id", *FEATURES, "total_score", "hired",
    "job_title", "department", "job_location", "salary_min", "salary_max",
]

# Thresholds on the total score.
RECOMMEND_THRESHOLD = 80.0
RULE_HIRE_THRESHOLD = 75.0

DEFAULT_MODEL_ID = "hire-classifier"
ADMIN_GROUP = "admins"

# Table names in the catalog.
BRONZE_CANDIDATES = "bronze_candidates"
BRONZE_JOBS = "bronze_job_requirements"
SILVER_CANDIDATES = "candidates"
SILVER_JOBS = "job_requirements"
GOLD_SUMMARY = "candidate_scoring_summary"
RESUMES = "hr_resumes"
