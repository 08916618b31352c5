from nightrate.cli import main

main()
