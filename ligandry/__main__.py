from ligandry.command_line import main

main()
