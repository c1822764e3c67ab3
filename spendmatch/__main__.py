from spendmatch.cli import main

main()
