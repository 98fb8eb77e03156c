from innledger.cli import main
from innledger.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
