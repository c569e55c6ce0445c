from hearthmill.cli import main

main()
