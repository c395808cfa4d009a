from fieldmarts.cli import main
from fieldmarts.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs)
