from ligandry.command_line import main
from ligandry.llm import queries

main(modules=[queries])
