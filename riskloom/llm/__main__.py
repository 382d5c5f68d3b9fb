"""Command-line entry point for the corpus jobs."""

from riskloom.cli import main
from riskloom.llm import jobs

JOBS = (
    jobs.archive_pages,
    jobs.extract_page_texts,
    jobs.identify_languages,
    jobs.score_toxicity,
    jobs.remove_boilerplate_lines,
    jobs.find_exact_duplicates,
    jobs.find_near_duplicates,
    jobs.find_benchmark_leaks,
    jobs.format_conversations,
    jobs.tokenize_documents,
)

if __name__ == "__main__":
    main(jobs=JOBS)
